"""Helpers for building small test tables from Python rows."""

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortlist.plans.defaults import ADVERTISER_ID, SCHEDULE
from shortlist.schemas import TABLES


def dec(day: int) -> date:
    """Return the given day of December 2024."""
    return date(2024, 12, day)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either an input table name or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLES.get(schema) or StructType.fromDDL(schema))
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def make_row_counts(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with :func:`collect_row_counts`."""
    return Counter(rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# All values below are synthetic test data, including the deliberately corrupted file contents.
_ADVERTISERS = [ADVERTISER_ID, "A", "a", "A ", "0071", "71", "NA", "Z", "", None]
_EDGE_CASE_PRODUCTS = [
    *[
        "p",
        "p ",
        " p",
        "P",
        "null",
        "47e2",
        "#1",
        'a"b,c',
        '"',
        "x\\y",
        "two\nlines",
        "cr\r\nlf",
    ],
    *["caf\u00e9", "cafe\u0301", "\uff50", "\U0001d4c5", "\U0001d4c5" * 20],
]
_PRODUCTS = [*_EDGE_CASE_PRODUCTS, *(f"p{index:02d}" for index in range(14))]
_MODELS = ["top_ctr", "top_product", "TOP_CTR"]
_METRICS = [0.0, -0.0, 0.25, 1.0, 2.5, 7.0, -1.0, None, math.nan, math.inf, -math.inf]
_SCORES = [
    *[
        "0.015625",
        "0.003125",
        "0.009375",
        "5e-06",
        " 0.25 ",
        "+1",
        ".5",
        "5.",
        "-3",
        "1E3",
    ]
    * 3,
    *["", None, "NaN", "inf", "0,25", "3d", "1e999", "0x10", "1\n", "\t1", ".", "1 2"],
]
_DATE_TEXTS = [
    *[
        "2024-12-16",
        "2024-12-18",
        "12/18/2024",
        " 2024-12-18 ",
        "2024-12-17T23:30:00-03:00",
    ]
    * 4,
    *[
        "2024-02-29 10:00",
        "2023-02-29",
        "18/12/2024",
        "2024-1-2",
        "0000-01-01",
        "",
        None,
        "T",
    ],
]
_CSV_BODIES = [
    "",
    "\ufeff",
    "\nadvertiser_id,product_id,type,date\nA,p,click,2024-12-01",
    "advertiser_id,product_id,type,date",
    "advertiser_id,product_id,type,date\r",
    "advertiser_id, product_id,type,date\nA,p,click,2024-12-01\n",
    'advertiser_id,"product_id,type,date\nA,p,click,2024-12-01\n',
    "\ufeff\ufeffadvertiser_id,product_id,type,date\nA,p,click,2024-12-01\n",
    '\ufeff"advertiser_id","product_id","type","date"\r\n"A","a""b,c","click","2024-12-01"\r\n',
    "date,extra,type,product_id,advertiser_id,date\n2024-11-30,x,click, p,A,1\n,,,,\n2024-02-30",
    "advertiser_id,product_id,date\nA,p01,2024-12-03\n\n\r\nA,p02,2024-12-3\nA,p03,2024-12-03,\n",
    'advertiser_id,product_id,type,date\nA,"cut\nA,b"c,,\nA,"x"y,,\n"",""\nA, "p",,\n"A","p"\r\r\n',
    "advertiser_id,product_id,type,date\nadvertiser_id,product_id,type,date\n0071,NA,,2025-01-01",
    "advertiser_id,product_id,type,date\n\ufeffA,p\rq,click,2024-12-01 \n \nA,p,click,0000-01-01",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all input tables with many ties, nulls, duplicates, outlier dates and unusual text."""
    choice = random.Random(seed).choice
    log_days = [
        *SCHEDULE.days(),
        date(1970, 1, 1),
        date(2024, 11, 17),
        dec(20),
        dec(31),
        None,
    ]
    products = [*_PRODUCTS, "", None]
    event_types = [
        "click",
        "click",
        "impression",
        "impression",
        "impression",
        "Click",
        "",
        None,
    ]
    stored_days = [date(2024, 11, 26), *map(dec, [2, 7, 8, 9, 10, 13, 16, 17])]

    def random_timestamp() -> datetime:
        day = choice(stored_days) + timedelta(choice([0, 0, 0, -1, 1]))
        return datetime.combine(
            day, choice([time(0), time(12, 30), time(23, 59, 59, 999_999)])
        )

    def generate_staged_rows(model: str) -> list[tuple]:
        rows = [
            (line_id, choice([1, 2, 3, 4]), choice(_ADVERTISERS[:4] * 4 + ["", None]))
            + (
                choice(_EDGE_CASE_PRODUCTS[:3] * 6 + products),
                choice(_SCORES),
                choice(_DATE_TEXTS),
            )
            + (choice([model] * 8 + [*_MODELS, "", None]),)
            for line_id in range(500)
        ]
        batch_failure_row = (500, 3, "A", "x" * 21, "1", "2024-12-18", model)
        skipped_row = (501, 4, "A", "x" * 21, "n/a", "2024-12-18", model)
        return [
            *rows,
            batch_failure_row,
            skipped_row,
            (502, 5, None, None, None, None, None),
        ]

    metrics_by_key = {
        (
            choice(_ADVERTISERS[:2] * 30 + _ADVERTISERS[:-1]),
            choice(_PRODUCTS),
            choice(stored_days),
        )
        + (choice(_MODELS),): choice(_METRICS)
        for _ in range(2500)
    }
    api_requests = [
        (
            request_id,
            random_timestamp(),
            choice(["recommendations"] * 6 + ["history", "stats"]),
        )
        + (choice([*_ADVERTISERS, "nobody"]), choice([*_MODELS, "other", None]))
        for request_id in range(250)
    ]
    advertiser_ids = [ADVERTISER_ID, "A", "A", "A ", "0071", "idle", "", None]
    return {
        "advertiser_ids": [(advertiser_id,) for advertiser_id in advertiser_ids],
        "ads_views": [
            *(
                tuple(map(choice, (_ADVERTISERS, products, event_types, log_days)))
                for _ in range(2500)
            ),
            *[("A", "p", "click", dec(5))] * 40,
        ],
        "product_views": [
            (
                choice(_ADVERTISERS),
                choice([*products, "unshown", "unshown2"]),
                choice(log_days),
            )
            for _ in range(1500)
        ],
        "recommendations": [
            (*key[:2], metric, *key[2:]) for key, metric in metrics_by_key.items()
        ],
        "staged_ctr": generate_staged_rows("top_ctr"),
        "staged_views": generate_staged_rows("top_product"),
        "api_requests": api_requests + api_requests[::7],
        "log_files": [
            (f"{dataset}/{index}-{copy}.csv", dataset, random_timestamp(), body)
            for dataset in ("ads_views", "product_views", "other")
            for index, body in enumerate(_CSV_BODIES)
            for copy in range(2)
        ],
        "advertiser_lists": [
            (choice(_ADVERTISERS), choice(SCHEDULE.shifted(2).days()))
            for _ in range(300)
        ],
    }
