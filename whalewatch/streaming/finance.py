"""Per-client tables maintained incrementally from a stream of finance rows.

Rows can arrive months late and must still be counted, so there is no watermark. Results are based
on event time and always match a batch run over all data received so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whalewatch import presets
from whalewatch.concurrency import run_concurrently
from whalewatch.functions.money import cents_to_euros
from whalewatch.functions.times import period_number
from whalewatch.operators.anchors import Horizon, compute_client_anchors
from whalewatch.operators.crossings import (
    with_hourly_running_totals,
    aggregate_hourly_deposits,
)
from whalewatch.operators.labels import (
    FIXED_HIGH_ROLLER_EUROS,
    Threshold,
    label_by_fixed_threshold,
)
from whalewatch.operators.skew import join_lookup
from whalewatch.operators.totals import aggregate_client_totals
from whalewatch.sources.schemas import as_ddl
from whalewatch.storage import materialize
from whalewatch.streaming.upserts import (
    LEDGER_RETENTION_PERIOD,
    KeyedTable,
    Trigger,
    start_foreach_batch_query,
)

# Number of hash buckets in per-client tables. It must not change once a table has been created.
CLIENT_BUCKETS = 8

# Per-client alert state: total deposits, the total excluding negative hours, and the latest hour.
_INTERNAL_COLUMNS = {
    "total_cents": "bigint",
    "gross_cents": "bigint",
    "latest": "timestamp",
}


@dataclass(frozen=True)
class StreamingTotals:
    """Maintains lifetime deposits, withdrawals and the fixed-threshold high-roller label per client.

    Spark's state store holds three integers per client, and only updated clients are emitted.
    """

    target: str
    high_roller_euros: float = FIXED_HIGH_ROLLER_EUROS
    client_buckets: int = CLIENT_BUCKETS

    def start(
        self, finance_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Start the query on a finance stream; see `start_foreach_batch_query` for `trigger`."""
        updates_df = label_by_fixed_threshold(
            aggregate_client_totals(finance_df), self.high_roller_euros
        )
        return start_foreach_batch_query(
            updates_df, self._table.upsert, f"{self.target}/checkpoint", trigger
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each client, as produced by `label_by_fixed_threshold`."""
        return self._table.read(spark)

    @property
    def _table(self) -> KeyedTable:
        value_schema = """total_deposit double, total_withdrawal double, deposit_count bigint,
            is_high_roller boolean"""
        return _make_client_table(
            f"{self.target}/totals", value_schema, self.client_buckets
        )


@dataclass(frozen=True)
class StreamingAnchors:
    """Maintains each client's `ftd`, `std` and `cutoff`, correcting them for late-arriving rows."""

    target: str
    horizon: Horizon = presets.DELIVERY_HORIZON
    client_buckets: int = CLIENT_BUCKETS

    def start(
        self, finance_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Start the query on a finance stream; see `start_foreach_batch_query` for `trigger`."""
        timestamps_df = finance_df.select("client_id", "timestamp_hour").dropna()
        return start_foreach_batch_query(
            timestamps_df, self.apply, f"{self.target}/checkpoint", trigger
        )

    def apply(self, timestamps_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored anchors.

        A client's two earliest timestamps are always among the stored two and the batch's first two.
        """
        batch_anchors_df = materialize(compute_client_anchors(timestamps_df))
        stored_df = self._table.look_up(batch_anchors_df, batch_id)
        previous_anchors_df = stored_df.selectExpr(
            "client_id", "ftd AS known_ftd", "std AS known_std"
        )
        updates_df = (
            batch_anchors_df.join(previous_anchors_df, "client_id", "left")
            .withColumn(
                "times", F.expr("array_sort(array(ftd, std, known_ftd, known_std))")
            )
            .filter("NOT (times[0] <=> known_ftd AND times[1] <=> known_std)")
            .selectExpr("client_id", "times[0] AS ftd", "times[1] AS std")
        )
        self._table.upsert(
            updates_df.withColumn("cutoff", self.horizon.cutoff()), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current anchors for each client with at least one non-null timestamp."""
        return self._table.read(spark)

    @property
    def _table(self) -> KeyedTable:
        value_schema = "ftd timestamp, std timestamp, cutoff timestamp"
        return _make_client_table(
            f"{self.target}/anchors", value_schema, self.client_buckets
        )


@dataclass(frozen=True)
class HighRollerAlerts:
    """Maintains an alert for each client whose cumulative deposits have exceeded a fixed threshold.

    A late row can change the crossing time, so hourly deposits per client are kept in a ledger
    partitioned by `period`. Each micro-batch replays the ledger only for those of its clients whose
    alert could change, starting at their earliest new hour; the opening balance is derived from
    their stored totals. Changes are recorded as `new`, `corrected` or `withdrawn`.
    """

    target: str
    high_roller_euros: float = FIXED_HIGH_ROLLER_EUROS
    client_buckets: int = CLIENT_BUCKETS
    period: timedelta = LEDGER_RETENTION_PERIOD

    def start(
        self, finance_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Start the query on a finance stream; see `start_foreach_batch_query` for `trigger`."""
        deposits_df = finance_df.select("client_id", "timestamp_hour", "deposit_eur")
        return start_foreach_batch_query(
            deposits_df, self.apply, f"{self.target}/checkpoint", trigger
        )

    def apply(self, deposits_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the ledger and update its clients' totals and alerts."""
        batch_hourly_df = materialize(aggregate_hourly_deposits(deposits_df))
        affected_clients_df, _ = run_concurrently(
            deposits_df.sparkSession,
            lambda: materialize(self._touched_clients(batch_hourly_df, batch_id)),
            lambda: self._ledger.upsert(batch_hourly_df, batch_id),
        )
        crossings_df = self._replayed_crossings(
            affected_clients_df.filter("NOT is_settled"), batch_id
        )
        updates_df = (
            affected_clients_df.join(crossings_df, "client_id", "left")
            .withColumn("alert", F.expr("if(is_settled, known_alert, replayed_alert)"))
            .selectExpr(
                "client_id",
                *_INTERNAL_COLUMNS,
                "alert.*",
                """CASE WHEN alert = known_alert THEN change
                    WHEN known_alert.crossed_at IS NULL THEN 'new'
                    WHEN alert.crossed_at IS NULL THEN 'withdrawn'
                    ELSE 'corrected' END AS change""",
                f"if(alert = known_alert, changed_in, {batch_id}L) AS changed_in",
            )
        )
        self._clients.upsert(updates_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the active alerts, excluding withdrawn ones."""
        active_alerts_df = self.latest_changes(spark).filter("change != 'withdrawn'")
        return active_alerts_df.drop("change", "changed_in")

    def latest_changes(self, spark: SparkSession) -> DataFrame:
        """Return the latest `change` and its batch ID for every client that has ever had an alert."""
        return (
            self._clients.read(spark)
            .filter("change IS NOT NULL")
            .drop(*_INTERNAL_COLUMNS)
        )

    def _touched_clients(self, batch_hourly_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated totals and previous alert for each client in the micro-batch.

        `is_settled` is true if the alert cannot change: either all the client's new rows are later
        than the crossing, or no ordering of their deposits could exceed the threshold.
        """
        can_cross = Threshold.of_euros(self.high_roller_euros).exceeded_by(
            "gross_cents"
        )
        previous_state_df = self._clients.look_up(
            batch_hourly_df.select("client_id").distinct(), batch_id
        )
        return (
            batch_hourly_df.groupBy("client_id")
            .agg(
                F.min("timestamp_hour").alias("earliest"),
                F.max("timestamp_hour").alias("newest"),
                F.sum("hour_cents").alias("added"),
                F.sum(F.greatest("hour_cents", F.lit(0))).alias("gross_added"),
            )
            .join(previous_state_df, "client_id", "left")
            .selectExpr(
                "client_id",
                "earliest",
                "coalesce(total_cents, 0) + added AS total_cents",
                "coalesce(gross_cents, 0) + gross_added AS gross_cents",
                "greatest(latest, newest) AS latest",
                "(crossed_at, total_at_crossing) AS known_alert",
                "coalesce(crossed_at < earliest, false) AS is_settled",
                "change",
                "changed_in",
            )
            .withColumn("is_settled", F.col("is_settled") | ~can_cross)
        )

    def _replayed_crossings(self, unsettled_df: DataFrame, batch_id: int) -> DataFrame:
        period_bounds = map(self._period, (F.min("earliest"), F.max("latest")))
        first_period, last_period = unsettled_df.select(*period_bounds).first()
        periods = () if first_period is None else range(first_period, last_period + 1)
        ledger_df = self._ledger.versions(
            unsettled_df.sparkSession, batch_id + 1, periods
        )
        replay_starts_df = unsettled_df.select("client_id", "earliest", "total_cents")
        hourly_df = (
            join_lookup(ledger_df, replay_starts_df, ["client_id"])
            .filter("timestamp_hour >= earliest")
            .groupBy("client_id", "total_cents", "timestamp_hour")
            .agg(F.sum("hour_cents").alias("hour_cents"))
        )
        running_totals_df = with_hourly_running_totals(
            hourly_df,
            ledger_df,
            sums={"so_far": "hour_cents"},
            totals={"in_all": "hour_cents"},
        ).withColumn("running", F.expr("total_cents - in_all + so_far"))
        exceeds_threshold = Threshold.of_euros(self.high_roller_euros).exceeded_by(
            "running"
        )
        exceeded_at = F.when(exceeds_threshold, F.col("timestamp_hour"))
        alert = F.struct(
            F.min(exceeded_at).alias("crossed_at"),
            cents_to_euros(F.min_by("running", exceeded_at)).alias("total_at_crossing"),
        )
        return running_totals_df.groupBy("client_id").agg(alert.alias("replayed_alert"))

    def _period(self, timestamp: Column | str) -> Column:
        return period_number(F.unix_micros(timestamp), self.period)

    @property
    def _ledger(self) -> KeyedTable:
        key_schema = "client_id bigint, timestamp_hour timestamp"
        partition_expr = self._period("timestamp_hour")
        return KeyedTable(
            f"{self.target}/ledger",
            key_schema,
            "hour_cents bigint",
            partition_expr,
            adds_up=True,
        )

    @property
    def _clients(self) -> KeyedTable:
        value_schema = f"""{as_ddl(_INTERNAL_COLUMNS)}, crossed_at timestamp, total_at_crossing double,
            change string, changed_in bigint"""
        return _make_client_table(
            f"{self.target}/clients", value_schema, self.client_buckets
        )


def _make_client_table(path: str, value_schema: str, num_buckets: int) -> KeyedTable:
    bucket = F.pmod(F.xxhash64(F.col("client_id").cast("bigint")), F.lit(num_buckets))
    return KeyedTable(path, "client_id bigint", value_schema, bucket)
