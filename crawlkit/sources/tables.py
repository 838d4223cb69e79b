"""Explicit schemas and readers for the crawler's tables.

Every table is read with a fixed schema, so a file with a drifted schema fails
at the scan instead of producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_SNAPSHOT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("html", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

START_URLS = T.StructType(
    [
        T.StructField("start_id", T.LongType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("list_pos", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)

CRAWL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("workers", T.IntegerType()),
        T.StructField("start_list", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_links", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("wall_ms", T.LongType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("exchanged", T.BooleanType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
)

ENCODED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_encoding", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

API_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RECORDED_RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField("body", T.BinaryType()),
        T.StructField("latency_ms", T.LongType()),
    ]
)

SITE_TOKENS = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "web_snapshot": WEB_SNAPSHOT,
    "start_urls": START_URLS,
    "crawl_runs": CRAWL_RUNS,
    "fetch_log": FETCH_LOG,
    "encoded_responses": ENCODED_RESPONSES,
    "api_log": API_LOG,
    "recorded_responses": RECORDED_RESPONSES,
    "site_tokens": SITE_TOKENS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the crawler's Parquet tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
