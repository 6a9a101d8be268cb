"""Plan checks: scans read only the columns a report needs and take its
filters, and no window without a partition key runs over raw rows."""

import pytest

from scriptorium.plans import catalogue, timelines, views

from .conftest import data_dir

BOUNDED_INPUTS = {"HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec",
                  "TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec"}
PASS_THROUGH = {"SortExec", "ShuffleExchangeExec", "ProjectExec", "FilterExec", "WholeStageCodegenExec",
                "InputAdapter", "WindowExec", "LocalLimitExec"}


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _physical(df):
    root = df._jdf.queryExecution().executedPlan()
    if root.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        root = root.inputPlan()
    return root


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _scans(df, table):
    return [n.toString() for n in _walk(_physical(df))
            if n.getClass().getSimpleName() == "FileSourceScanExec" and f"{table}.parquet" in n.toString()]


@pytest.mark.parametrize("job,filtered", [
    (views.day_view_stats, "viewed_at"),
    (views.most_recent_views, "quote_id"),
    (views.segment_breakdown, "user_id"),
    (views.quote_view_summary, None),
    (views.device_country_grid, None),
])
def test_view_reports_prune_and_push_down(spark, job, filtered):
    scans = _scans(job(spark, data_dir("sf0.001")), "quote_views")
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema:"):]
        assert "user_agent" not in schema and "referrer" not in schema, scan
        if filtered:
            pushed = scan[scan.index("PushedFilters:"):scan.index("ReadSchema:")]
            assert filtered in pushed, scan


@pytest.mark.parametrize("job", [timelines.rank_within_author, timelines.running_count_frames, timelines.longest_gaps,
                                 timelines.lag_offsets, timelines.moving_average_length])
def test_timelines_read_quotes_twice_at_most_and_shuffle_no_text(spark, job):
    plan = job(spark, data_dir("sf0.001"))
    assert 1 <= len(_scans(plan, "quotes")) <= 2
    for node in _walk(_physical(plan)):
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            assert "text" not in [a.name() for a in map(node.output().apply, range(node.output().size()))]


def _source_below(node):
    """The first node under ``node`` that is not a sort, exchange, projection
    or another window."""
    while node.getClass().getSimpleName() in PASS_THROUGH:
        kids = _children(node)
        if len(kids) != 1:
            break
        node = kids[0]
    return node.getClass().getSimpleName()


def _unpartitioned_windows(df):
    return [n for n in _walk(_physical(df))
            if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()]


@pytest.mark.parametrize("job,expect_some", [
    (timelines.rank_within_author, False), (timelines.author_activity_timeline, False),
    (timelines.longest_gaps, True), (timelines.running_length_share, False),
    (timelines.moving_average_length, False), (timelines.author_leaderboard, True),
    (views.global_running_count, True), (views.most_recent_views, True), (catalogue.paginate_quotes, True),
])
def test_unpartitioned_windows_see_only_bounded_inputs(spark, job, expect_some):
    windows = _unpartitioned_windows(job(spark, data_dir("sf0.001")))
    assert bool(windows) == expect_some
    for window in windows:
        assert _source_below(_children(window)[0]) in BOUNDED_INPUTS, window.toString()


def test_window_over_raw_rows_is_caught(spark):
    from pyspark.sql import Window as W
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_dir('sf0.001')}/quotes.parquet") \
        .withColumn("n", F.row_number().over(W.orderBy("quote_id")))
    windows = _unpartitioned_windows(raw)
    assert windows and _source_below(_children(windows[0])[0]) not in BOUNDED_INPUTS
