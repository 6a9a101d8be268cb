"""Large ids, missing prices, clashing keys and clock changes, on rows made up
for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scriptorium.operators import pricing, replay
from scriptorium.operators.sequence import epoch_micros, number_within, time_bucket
from scriptorium.sources.views import exact_copies_dropped

BIG, NOON = 2**60 + 1, dt.datetime(2026, 3, 8, 1, 59, 59, 5)


def test_replays_keep_large_ids(spark):
    collections = spark.createDataFrame([(BIG,)], "collection_id bigint")
    items = spark.createDataFrame([(BIG, BIG + 2)], "collection_id bigint, quote_id bigint")
    commands = spark.createDataFrame([(BIG + 4, NOON, BIG, "add", BIG + 6)],
                                     "seq bigint, ts timestamp_ntz, collection_id bigint, op string, quote_id bigint")
    found = {(r.kind, r.seq, r.quote_id) for r in replay.replay_membership(collections, items, commands).collect()}
    assert found == {("outcome", BIG + 4, BIG + 6), ("member", 0, BIG + 2), ("member", 0, BIG + 6)}


def test_session_replay_keeps_large_ids(spark):
    events = spark.createDataFrame(
        [(BIG, NOON, "f", BIG, "login", None, "a"), (BIG + 1, NOON, None, None, "refresh", "zz", None)],
        "seq bigint, ts timestamp_ntz, family_id string, user_id bigint, op string, token_hash string, new_hash string")
    found = replay.replay_sessions(spark, events).collect()
    assert {r.seq for r in found if r.kind == "event"} == {BIG, BIG + 1}
    assert [r.user_id for r in found if r.kind == "token"] == [BIG]


def test_a_line_without_a_price_adds_nothing(spark):
    lines = spark.sql("""SELECT array(named_struct('unit_price', CAST(2.50 AS DECIMAL(18,2)), 'quantity', 2),
                                      named_struct('unit_price', CAST(NULL AS DECIMAL(18,2)), 'quantity', 3)) AS items""")
    row = lines.select(*[c.alias(n) for n, c in pricing.line_rollup(F.col("items")).items()]).first()
    assert row.line_count == 2 and row.subtotal == Decimal("5") and row.tax > 0


def test_different_views_under_one_id_fail(spark):
    views = "view_id bigint, quote_id bigint, country string"
    copies = spark.createDataFrame([(1, 2, None), (1, 2, None), (2, 2, "IN")], views)
    assert exact_copies_dropped(copies).count() == 2
    with pytest.raises(Exception, match="different views share view_id 1"):
        exact_copies_dropped(spark.createDataFrame([(1, 2, None), (1, 3, None)], views)).collect()


def test_clock_changes_of_the_session_do_not_matter(spark):
    times = [NOON + dt.timedelta(minutes=20 * i) for i in range(9)]
    frame = spark.createDataFrame(list(enumerate(times)), "id int, ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        numbered = number_within(frame, [], ["ts"], time_bucket("ts", 60), name="pos").collect()
        micros = dict(map(tuple, frame.select("id", epoch_micros("ts")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r.pos == r.id + 1 for r in numbered)
    assert all(micros[i] == (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for i, t in enumerate(times))
