"""Explicit schemas and readers for the four tables of the trade domain.

Every reader binds columns by name and casts them to the declared type, so a
file with extra columns or another column order still reads correctly and a
missing required column fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.sources.csv_text import read_csv_text

# The eight fields of a trade line, in log order.
TRADE_FIELDS = [
    "timestamp",
    "direction",
    "price",
    "quantity",
    "pnl",
    "strategy_permutation",
    "simulation_id",
    "account",
]
# The fields that identify the order a fill belongs to.
BURST_KEYS = ["account", "simulation_id", "strategy_permutation", "direction"]

TRADE_FILLS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("strategy_permutation", T.StringType()),
        T.StructField("simulation_id", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TRADE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("account", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("strategy_permutation", T.StringType()),
        T.StructField("simulation_id", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Raw calendar records are read entirely as text and typed later.
CALENDAR_FEED_TEXT_FIELDS = [
    "timestamp",
    "date",
    "time",
    "event_name",
    "title",
    "country",
    "forecast",
    "actual",
    "previous",
    "importance",
    "timezone",
]
CALENDAR_FEED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in CALENDAR_FEED_TEXT_FIELDS]
)

CALENDAR_STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("previous", T.DoubleType()),
        T.StructField("importance", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, required: list[str] | None = None) -> DataFrame:
    """Select the schema's columns by name, cast to their types; fail if a required one is absent."""
    present = set(df.columns)
    needed = required if required is not None else [f.name for f in schema.fields]
    missing = [c for c in needed if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_trade_fills(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade-log lines of a data folder, with the explicit trade-line schema."""
    return conform(spark.read.parquet(table_path(root, "trade_fills")), TRADE_FILLS_SCHEMA)


def read_trade_store(spark: SparkSession, root: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, "trade_store")), TRADE_STORE_SCHEMA)


def read_calendar_feed(spark: SparkSession, root: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, "calendar_feed")), CALENDAR_FEED_SCHEMA)


def read_calendar_store(spark: SparkSession, root: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, "calendar_store")), CALENDAR_STORE_SCHEMA)


# What CSV writers put for a missing value, beside an empty field.
CSV_NULL_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """Trade lines from CSV files with a header.

    Columns are bound by header name, so their order is free and extra columns
    are ignored; the eight trade fields are required.  Fields that are exactly
    a null word, quoted or not, become null; other text stays as written (see
    ``read_csv_text``).  Lines of files without a ``line_id`` are numbered, so
    that they can be cleaned like others.
    """
    raw = read_csv_text(spark, path)
    missing = [c for c in TRADE_FIELDS if c not in raw.columns]
    if missing:
        raise ValueError(f"trade file {path} lacks required columns: {missing}")
    kept = [c for c in [*TRADE_FIELDS, "line_id"] if c in raw.columns]
    known = raw.select(*[F.when(~F.col(c).isin(CSV_NULL_WORDS), F.col(c)).alias(c) for c in kept])
    line_id = F.col("line_id").cast("long") if "line_id" in kept else F.monotonically_increasing_id().alias("line_id")
    numeric = {"price", "quantity", "pnl"}
    return known.select(*[F.col(c).try_cast("double").alias(c) if c in numeric else F.col(c) for c in TRADE_FIELDS], line_id)


def read_calendar_feed_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Raw calendar records from JSON files, every field read as text.

    Records may carry any subset of the feed fields; absent ones are null.
    ``multi_line`` reads files that hold one JSON array instead of one record
    per line.
    """
    text_schema = T.StructType(
        [T.StructField("record_id", T.LongType()), T.StructField("fetched_at", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in CALENDAR_FEED_TEXT_FIELDS]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("multiLine", multi_line)
        .option("primitivesAsString", True)
        .json(path)
    )
    return raw.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
