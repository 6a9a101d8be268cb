import datetime as dt

import pytest
from pyspark.sql import functions as F

from scriptorium.plans import views as v

from .conftest import assert_same, data_dir, duck, rows_of_spark

CASES = [
    (v.day_view_stats, v.DAY_VIEW_STATS_SQL),
    (v.clustered_day_view_stats, v.CLUSTERED_DAY_VIEW_STATS_SQL),
    (v.device_country_grid, v.DEVICE_COUNTRY_GRID_SQL),
    (v.most_recent_views, v.MOST_RECENT_VIEWS_SQL),
    (v.rare_country_views, v.RARE_COUNTRY_VIEWS_SQL),
    (v.quote_view_summary, v.QUOTE_VIEW_SUMMARY_SQL),
    (v.segment_breakdown, v.SEGMENT_BREAKDOWN_SQL),
    (v.global_running_count, v.GLOBAL_RUNNING_COUNT_SQL),
    (v.purge_bot_views, v.PURGE_BOT_VIEWS_SQL),
    (v.clone_first_views, v.CLONE_FIRST_VIEWS_SQL),
    (v.ingest_quote_views, v.INGEST_QUOTE_VIEWS_SQL),
    (v.write_views_covering, v.WRITE_VIEWS_COVERING_SQL),
    (v.write_views_partitioned, v.WRITE_VIEWS_PARTITIONED_SQL),
    (v.quote_save_rate, v.QUOTE_SAVE_RATE_SQL),
    (v.user_visits, v.USER_VISITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_covering_copy_answers_newest_views(spark, tmp_path):
    root = data_dir("sf0.01")
    v.write_views_covering(spark, root, out=str(tmp_path / "cov"))
    from_copy = v.newest_from_covering(spark, str(tmp_path / "cov"), 7)
    full = v.most_recent_views(spark, root).drop("user_id")
    assert rows_of_spark(from_copy) == rows_of_spark(full)


def test_partition_read_returns_one_country(spark, tmp_path):
    root = data_dir("sf0.01")
    stored = v.write_views_partitioned(spark, root, out=str(tmp_path / "part"))
    gb = spark.read.parquet(str(tmp_path / "part" / "country=GB"))
    assert gb.count() == stored.where(F.col("country") == "GB").count() > 0
    plan = stored.where(F.col("country") == "MT")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "country" in plan


def test_layout_report(spark, tmp_path):
    rep = {r.layout: r for r in v.layout_report(spark, data_dir("sf0.01"), out=str(tmp_path / "l")).collect()}
    assert set(rep) == {"raw", "clustered", "covering", "partitioned", "bucketed"}
    assert rep["clustered"].rows == rep["covering"].rows == rep["partitioned"].rows < rep["raw"].rows
    assert rep["covering"].bytes < rep["clustered"].bytes
    for name, r in rep.items():
        on_disk = [f.stat().st_size for f in (tmp_path / "l" / name).rglob("*.parquet")] if name != "raw" else None
        assert on_disk is None or (r.files, r.bytes) == (len(on_disk), sum(on_disk))
        assert r.extra_bytes == (0 if name == "clustered" else r.bytes)
        assert float(r.times_base) == pytest.approx(1 + r.extra_bytes / rep["clustered"].bytes, abs=0.01)


def test_tables_bucketed_alike_join_without_moving_rows(spark, tmp_path, monkeypatch):
    stored, plans = [], []
    write, stage = v.layout.write_bucketed, v.sinks.stage
    monkeypatch.setattr(v.layout, "write_bucketed", lambda *args: stored.append(write(*args)) or stored[-1])
    monkeypatch.setattr(v.sinks, "stage", lambda df, *args: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stage(df, *args))
    v.quote_save_rate(spark, data_dir("sf0.01"), out=str(tmp_path / "s"))
    (plan,) = plans
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    on_quote = stored[0].join(stored[1].hint("merge"), "quote_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in on_quote and "Exchange" not in on_quote
    for name in ("viewers", "savers"):
        files = list((tmp_path / "s" / name).glob("*.parquet"))
        assert 1 <= len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_report_counts_dropped_copies(spark, folder, tmp_path):
    from scriptorium.sources.sinks import read_published

    root = data_dir(folder)
    stored = v.ingest_quote_views(spark, root, out=str(tmp_path / "ingest"))
    report = read_published(spark, str(tmp_path / "ingest"), "ingest_report").collect()
    want = duck(root).sql("SELECT count(*) - count(DISTINCT view_id) FROM quote_views").fetchall()[0][0]
    assert [r.dropped_copies for r in report] == [want]
    assert stored.count() == stored.select("view_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_day_stats_read_only_that_day(spark, folder, tmp_path):
    import datetime as dt

    root = data_dir(folder)
    stored = v.ingest_quote_views(spark, root, out=str(tmp_path / "ingest"))
    path = stored.inputFiles()[0].rsplit("/", 1)[0]
    for day in [dt.date(2026, 2, 1), dt.date(2026, 3, 15), dt.date(2025, 1, 1)]:
        got = v.stored_day_view_stats(spark, path, day)
        assert rows_of_spark(got) == rows_of_spark(v.day_view_stats(spark, root, day))
    plan = v.stored_day_view_stats(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "view_date" in plan[plan.index("PushedFilters"):]


def test_visits_are_the_same_however_busy_a_user_is(spark, tmp_path):
    """Made-up views with a copy, equal times, a missing time and a missing user.
    Views of users who are not busy are shuffled once."""
    t = dt.datetime(2026, 3, 1, 23, 50)
    rows = [(i, i % 3, user, t + dt.timedelta(minutes=m), i if i % 2 else None, f"r{i}" if i % 4 else None)
            for i, (user, m) in enumerate([(1, 0), (1, 30), (1, 61), (1, 61), (1, 20), (2, 5), (None, 0), (None, 10), (None, 90), (1, 200)])]
    rows += [rows[1], (20, 1, 2, None, 5, "r"), (21, 1, 2, None, None, None)]
    schema = "view_id bigint, quote_id bigint, user_id bigint, viewed_at timestamp_ntz, dwell_seconds int, referrer string"
    views = spark.createDataFrame(rows, schema)
    views.write.parquet(str(tmp_path / "quote_views.parquet"))
    few, some, all_busy = (rows_of_spark(v.user_visits(spark, str(tmp_path), busy=n)) for n in (100, 4, 0))
    assert few == some == all_busy and len(few) == 8
    assert v.visits_by_user(views, 1800)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
