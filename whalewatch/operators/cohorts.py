"""Filter tables to client cohorts and track cohort milestones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.functions.literals import literal_table
from whalewatch.functions.times import (
    parse_timestamp,
    period_label,
    utc_month,
    whole_days_between,
)
from whalewatch.operators.anchors import ANCHORS
from whalewatch.operators.relational import union_by_name
from whalewatch.operators.skew import join_lookup


def get_registered_clients(details: DataFrame) -> DataFrame:
    """Return the client dimension, keyed by `client_id` like every other table."""
    return details.withColumnRenamed("id", "client_id")


def get_distinct_clients(df: DataFrame) -> DataFrame:
    """Return the distinct non-null client IDs in `df`."""
    return df.select("client_id").filter("client_id IS NOT NULL").distinct()


def filter_to_cohort(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Semi-join `facts` to the distinct clients in `cohort`, preserving the column order."""
    filtered_df = join_lookup(
        facts, cohort.select("client_id"), ["client_id"], "left_semi"
    )
    return filtered_df.select(*facts.columns)


def flag_listed_clients(clients: DataFrame, client_list: DataFrame) -> DataFrame:
    """Add `is_listed`, ignoring null, duplicate and unknown IDs in the manual `client_list`."""
    listed_df = get_distinct_clients(client_list).withColumn("is_listed", F.lit(True))
    return clients.join(listed_df, "client_id", "left").fillna(False, ["is_listed"])


def summarize_cohort_coverage(
    tables: Mapping[str, DataFrame], cohort: DataFrame
) -> DataFrame:
    """Count the rows and clients that `filter_to_cohort` keeps or drops per table, by reason."""
    per_client = (
        union_by_name(
            df.selectExpr(f"{i} AS table_no", "client_id")
            for i, df in enumerate(tables.values())
        )
        .groupBy("table_no", "client_id")
        .count()
        .join(cohort.selectExpr("client_id", "true AS kept"), "client_id", "left")
        .selectExpr("*", "kept IS NULL AND client_id IS NOT NULL AS stranger")
    )
    agg_exprs = {
        "row_count": "sum(count)",
        "kept_rows": "sum(count) FILTER (WHERE kept)",
        "kept_clients": "count_if(kept)",
        "null_client_rows": "sum(count) FILTER (WHERE client_id IS NULL)",
        "unknown_rows": "sum(count) FILTER (WHERE stranger)",
        "unknown_clients": "count_if(stranger)",
    }
    per_table = per_client.groupBy("table_no").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    table_names = literal_table(
        cohort.sparkSession, enumerate(tables), table_no="int", table_name="string"
    )
    return table_names.join(per_table, "table_no", "left").drop("table_no").fillna(0)


def get_registrations(details: DataFrame) -> DataFrame:
    """Return `client_id` and `registered_at`, which is null where `created` cannot be parsed."""
    return get_registered_clients(details).select(
        "client_id", parse_timestamp("created").alias("registered_at")
    )


def with_registration_lags(anchors: DataFrame, details: DataFrame) -> DataFrame:
    """Add `registered_at`, plus `days_to_ftd` and `days_to_std` in whole days since registration."""
    return anchors.join(get_registrations(details), "client_id", "left").withColumns(
        {
            f"days_to_{anchor}": whole_days_between("registered_at", anchor)
            for anchor in ANCHORS
        }
    )


def compute_milestone_curves(anchors: DataFrame, details: DataFrame) -> DataFrame:
    """Return client counts, cumulative counts and shares per milestone and non-empty month.

    The milestones are `registration`, `ftd` and `std`. The window functions run after aggregation,
    so each partition has only one row per month.
    """
    registrations = get_registrations(details).selectExpr(
        "'registration' AS milestone", "registered_at AS reached_at"
    )
    events = registrations.unionByName(
        anchors.unpivot([], list(ANCHORS), "milestone", "reached_at")
    )
    milestone_window = Window.partitionBy("milestone")
    ordered_window = milestone_window.orderBy("month")
    cumulative_count = F.sum("client_count").over(ordered_window)
    cumulative_share = cumulative_count / F.sum("client_count").over(milestone_window)
    later_months = F.count("*").over(milestone_window) - F.row_number().over(
        ordered_window
    )
    return (
        events.groupBy("milestone", utc_month("reached_at").alias("month"))
        .agg(F.count("reached_at").alias("client_count"))
        .filter("client_count > 0")
        .select(
            "milestone",
            period_label("month", "YearMonth").alias("year_month"),
            "client_count",
            cumulative_count.alias("cumulative_count"),
            cumulative_share.alias("cumulative_share"),
            (1 - cumulative_share).alias("remaining_share"),
            later_months.cast("int").alias("later_months"),
        )
    )
