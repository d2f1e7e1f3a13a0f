"""Declared schemas of the raw landing tables and a reader that applies them.

Inputs are never schema-inferred: each table is read with the schema below,
so a column that changes type upstream fails the read instead of silently
changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("quoted_at", T.TimestampNTZType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

OBSERVATION = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("value", T.StringType())]
)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("units", T.StringType()),
        T.StructField("observations", T.ArrayType(OBSERVATION)),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("receipts_bn", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AREAS = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("index_symbol", T.StringType()),
        T.StructField("rate_series", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("profile", T.StringType()),
    ]
)

NAMED_PERIODS = T.StructType(
    [
        T.StructField("ord", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "quotes": QUOTES,
    "payloads": PAYLOADS,
    "receipts": RECEIPTS,
    "areas": AREAS,
    "named_periods": NAMED_PERIODS,
}

INPUT_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Inputs:
    """The five input tables of one landing folder, read lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
