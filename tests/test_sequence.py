"""Chunked numbering against Spark's own windows on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scriptorium.operators.sequence import (attach_offset, neighbours_within, number_in_order, number_within, ranks_within,
                                           time_bucket)

from .conftest import rows_of_spark


def _rows():
    # Made-up rows: a NULL key, a key spread over many hours, ties on time
    # broken by id, and NULL measures.
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        key = None if i % 7 == 0 else (1 if i % 3 else i % 5)
        ts = t0 + dt.timedelta(minutes=17 * (i // 2))
        rows.append((i, key, ts, None if i % 11 == 0 else i % 13))
    return rows


def test_number_within_matches_windows(spark):
    df = spark.createDataFrame(_rows(), "id bigint, k bigint, ts timestamp_ntz, m int")
    order = ["ts", "id"]
    got = number_within(df, ["k"], order, time_bucket("ts", 3600), name="pos", running={"run": F.col("m")})
    got = attach_offset(got, ["k"], "pos", 1, {"prev_id": "id"})
    w = W.partitionBy("k").orderBy(*order)
    want = df.select(
        "id", "k", "ts", "m",
        F.row_number().over(w).alias("pos"),
        F.sum("m").over(w.rowsBetween(W.unboundedPreceding, W.currentRow)).alias("run"),
        F.lag("id").over(w).alias("prev_id"))
    cols = ["id", "k", "ts", "m", "pos", "run", "prev_id"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))


def test_whole_table_numbering_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id bigint, k bigint, ts timestamp_ntz, m int")
    got = number_within(df, [], ["ts", "id"], time_bucket("ts", 60), name="pos")
    want = df.select("id", F.row_number().over(W.orderBy("ts", "id")).alias("pos"))
    assert rows_of_spark(got.select("id", "pos")) == rows_of_spark(want)


def test_rank_and_dense_rank_match_windows(spark):
    df = spark.createDataFrame(_rows(), "id bigint, k bigint, ts timestamp_ntz, m int")
    got = ranks_within(df, ["k"], ["ts", "id"], "ts", time_bucket("ts", 3600))
    w = W.partitionBy("k").orderBy("ts")
    want = df.select("id", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
                     F.count(F.lit(1)).over(w).alias("range_count"))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    numbered = df.select("id", F.row_number().over(W.partitionBy("k").orderBy("ts", "id")).alias("ordinal"))
    assert rows_of_spark(got.select("id", "ordinal")) == rows_of_spark(numbered)


@pytest.mark.parametrize("seconds", [60, 3600, 86400, 10**9])
def test_neighbours_match_windows(spark, seconds):
    """From chunks of single rows to one chunk for all."""
    df = spark.createDataFrame(_rows(), "id bigint, k bigint, ts timestamp_ntz, m int")
    got = neighbours_within(df, ["k"], ["ts", "id"], time_bucket("ts", seconds), {
        "one": ("m", 1), "three": ("id", 3), "next": ("id", -1), "next_two": ("m", -2)})
    w = W.partitionBy("k").orderBy("ts", "id")
    want = df.select("*", F.lag("m").over(w), F.lag("id", 3).over(w), F.lead("id").over(w), F.lead("m", 2).over(w))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_order_of_names_that_share_a_prefix(spark, tmp_path):
    """Every name starts alike; no range holds more than twice the mean, and
    numbers follow the order of all names, a missing one first."""
    names = [None] + [f"Saint {i * 7919 % 5000:05d}" for i in range(5000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_in_order(spark.createDataFrame([(n,) for n in names], "name string"), ["name"], str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.name for r in sorted(found, key=lambda r: r.place)] == [None, *sorted(names[1:])]
    assert sorted(r.place for r in found) == list(range(5001))
    sizes = [r["count"] for r in spark.read.parquet(*map(str, tmp_path.glob("_staged-ordered-*"))).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * 5001 / 8
