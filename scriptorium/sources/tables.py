"""Declared schemas of the stored tables and a typed reader.

Schemas are declared, never inferred: a reader that meets a file with other
column types fails instead of silently changing the meaning of a column.
Timestamps are ``timestamp_ntz`` values holding UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "topics": "topic_id bigint, kind string, name string, parent_id bigint",
    "authors": "author_id bigint, full_name string, birth_year int",
    "quotes": ("quote_id bigint, author_id bigint, author string, category_id bigint, text string, "
               "created_at timestamp_ntz, is_deleted boolean, owner_id string, like_count bigint"),
    "quote_tags": "quote_id bigint, tag_id bigint",
    "quote_views": ("view_id bigint, quote_id bigint, user_id bigint, viewed_at timestamp_ntz, "
                    "country string, device string, dwell_seconds int, user_agent string, "
                    "referrer string, ingested_at timestamp_ntz"),
    "quote_collections": "collection_id bigint, name string, owner_id string, created_at timestamp_ntz",
    "collection_items": "item_id bigint, collection_id bigint, quote_id bigint, added_at timestamp_ntz",
    "membership_commands": "seq bigint, ts timestamp_ntz, collection_id bigint, op string, quote_id bigint",
    "refresh_tokens": ("token_id bigint, token_hash string, user_id bigint, family_id string, "
                       "created_at timestamp_ntz, expires_at timestamp_ntz, revoked_at timestamp_ntz, "
                       "replaced_by_hash string"),
    "session_events": ("seq bigint, ts timestamp_ntz, family_id string, user_id bigint, op string, "
                       "token_hash string, new_hash string"),
    "order_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "api_requests": ("request_id bigint, ts timestamp_ntz, trace_id string, method string, path string, "
                     "status int, latency_ms double, authorization string, "
                     "claims map<string,string>, statements array<string>"),
    "counter_log": "seq bigint, ts timestamp_ntz, txn_id bigint, op string, quote_id bigint, like_count bigint",
    "running_requests": ("row_id bigint, sample_id bigint, sampled_at timestamp_ntz, spid int, blocked_by int, "
                         "wait_type string, is_sampler boolean"),
    "deadlock_reports": "doc_id bigint, server string, captured_at timestamp_ntz, document string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, root).quotes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
