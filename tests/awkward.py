"""Generate a small synthetic catalog of edge cases for tests.

Timestamps fall on window boundaries and one microsecond either side, amounts include ties and
negatives, 10% of values are null, rows are duplicated, and one hot client has a third of the
activity.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import ARROW_TYPES
from whalewatch import presets
from whalewatch.functions.times import utc
from whalewatch.sources.schemas import SCHEMAS

HOT_CLIENT_ID = 7
CLIENT_IDS = [-3, 0, *range(1, 80), 2**40]
HIGH_ACTIVITY_DATES = [
    "2020-01-01",
    "2021-01-06",
    "2022-01-01",
    "2022-07-01",
    "2023-05-31",
    "2023-08-01",
]
DAY_OFFSETS = [0, 0, 1, 2, 7, 14, 28, 30, 42, 56, 60]
TIME_OFFSETS = [timedelta(hours=h) for h in (0, 0, 0, -3, -12, 5)] + [
    timedelta(microseconds=m) for m in (-1, 1)
]
AMOUNTS = [
    0.0,
    0.1,
    0.2,
    1.0,
    1.005,
    -2.675,
    2.0,
    50.0,
    100.0,
    125.0,
    250.0,
    -250.0,
    500.0,
    1000.0,
]
TEXTS = ["", " a", "a", "A", "missing", "é", "é", "～", "\U0001f600", "x" * 300]
SCORES = [0.0, 0.04, 0.05, 0.07, 0.25, 0.29, 0.5, 0.57, 0.65, 1.0]

# Synthetic export files with intentionally malformed content.
EXPORT_FILES = [
    ("finance_hourly/empty.json", ""),
    ("finance_hourly/blank.json", "\n \r\n"),
    ("finance_hourly/good.json", '{"client_id": 1}\r\n\r\n{"deposit_eur": "n/a"}\n{}'),
    ("finance_hourly/cut.json", '{"client_id": 1}\n\n{"client_id"'),
    ("finance_hourly/extra.json", '{"a": 1} {"a": 2}\n[{"a": 1}]\n7\nnull\n{"a": 1}\n'),
    ("finance_hourly/upper.JSON", "not read"),
]


def write_catalog(folder: Path, empty: bool = False) -> str:
    """Write every standard table with edge-case rows, or with no rows if `empty` is set."""
    generator = _TestDataGenerator(random.Random(11))
    for name, column_types in SCHEMAS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
        )
        rows = [] if empty else generator.rows(name)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class _TestDataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng

    def rows(self, table_name: str) -> list[dict]:
        if table_name == "export_files":
            return [
                {"file_path": path, "file_text": text} for path, text in EXPORT_FILES
            ]
        if table_name == "client_details":
            registered_ids = [*CLIENT_IDS[:-6], 900, 901]
            return [
                self.row(table_name, client_id) | {"id": client_id}
                for client_id in registered_ids
            ]
        if table_name in ("bonus_usage", "legacy_scores"):
            horizons = [*(horizon.name for horizon in presets.HORIZONS), "STD_4W"]
            return [
                self.row(table_name, client_id)
                | {"client_id": client_id, "horizon": horizon, "prob": self.score()}
                for client_id in [*CLIENT_IDS, 902]
                for horizon in self.rng.sample(horizons, 7)
            ]
        num_rows = 30 if table_name in ("validation_cohort", "override_list") else 900
        sampled_ids = self.rng.choices(
            CLIENT_IDS, weights=range(len(CLIENT_IDS), 0, -1), k=num_rows * 2 // 3
        )
        client_ids = [HOT_CLIENT_ID] * (num_rows // 3) + sampled_ids
        rows = [self.row(table_name, client_id) for client_id in client_ids]
        return [
            *rows,
            *self.rng.sample(rows, num_rows // 20),
            *[rows[0]] * (num_rows // 15),
        ]

    def row(self, table_name: str, client_id: int) -> dict:
        return {
            column: (
                None
                if self.rng.random() < 0.1
                else self.value(column, dtype, client_id)
            )
            for column, dtype in SCHEMAS[table_name].items()
        }

    def value(self, column: str, dtype: str, client_id: int):
        if column == "client_id":
            return client_id
        if column == "age":
            return self.rng.choice([-1.0, 0.0, 5.0, 34.5, 95.0, 95.5])
        if column in ("created", "start_time", "end_time"):
            return self.time_text(self.time(client_id))
        if dtype == "timestamp":
            return self.time(client_id)
        choices = {
            "bigint": range(5),
            "boolean": [True, False],
            "double": AMOUNTS,
            "string": TEXTS,
        }
        return self.rng.choice(choices[dtype])

    def score(self) -> float:
        return self.rng.choice([self.rng.random(), self.rng.choice(SCORES)])

    def time(self, client_id: int) -> datetime:
        days = self.rng.choice(DAY_OFFSETS) * self.rng.choice([-1, 1])
        return (
            utc(HIGH_ACTIVITY_DATES[client_id % len(HIGH_ACTIVITY_DATES)])
            + timedelta(days)
            + self.rng.choice(TIME_OFFSETS)
        )

    def time_text(self, timestamp: datetime) -> str:
        local_timestamp = timestamp.astimezone(
            timezone(timedelta(hours=-3, minutes=-30))
        )
        return self.rng.choice(
            [
                f"{timestamp:%Y-%m-%d %H:%M:%S.%f} UTC",
                f" {timestamp:%Y-%m-%dT%H:%M:%S} ",
                f"{timestamp:%m/%d/%Y %H:%M:%S}",
                f"{timestamp:%Y-%m-%d}",
                local_timestamp.isoformat(),
                self.rng.choice(["", "n/a", "2021-02-30", "2021-01-01 24:00:00"]),
            ]
        )
