import datetime as dt

import pytest

from scriptorium.plans import timelines as t

from .conftest import assert_same, data_dir, duck

CASES = [
    (t.author_activity_timeline, t.AUTHOR_ACTIVITY_TIMELINE_SQL),
    (t.running_count_frames, t.RUNNING_COUNT_FRAMES_SQL),
    (t.first_last_quote, t.FIRST_LAST_QUOTE_SQL),
    (t.rank_within_author, t.RANK_WITHIN_AUTHOR_SQL),
    (t.author_leaderboard, t.AUTHOR_LEADERBOARD_SQL),
    (t.longest_gaps, t.LONGEST_GAPS_SQL),
    (t.lag_offsets, t.LAG_OFFSETS_SQL),
    (t.running_length_share, t.RUNNING_LENGTH_SHARE_SQL),
    (t.moving_average_length, t.MOVING_AVERAGE_LENGTH_SQL),
    (t.author_partition_totals, t.AUTHOR_PARTITION_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_longest_gaps_break_ties_by_name_then_id(spark, tmp_path):
    """Equal days: authors by name, missing ones last, then quote ids; a longer
    exact gap doesn't matter."""
    authors = [(1, "b", 1900), (2, "a", 1900), (3, "a", None)]
    quotes = [(author * 10 + i, author, dt.datetime(2026, 1, 1 + 5 * i, hour * i)) for author, hour in ((1, 9), (2, 1), (3, 2), (4, 23)) for i in (0, 1)]
    spark.createDataFrame(authors, "author_id bigint, full_name string, birth_year int").write.parquet(f"{tmp_path}/authors.parquet")
    spark.createDataFrame(quotes, "quote_id bigint, author_id bigint, created_at timestamp_ntz") \
        .selectExpr("*", "'x' AS author", "1L AS category_id", "'t' AS text", "false AS is_deleted", "'1' AS owner_id", "0L AS like_count") \
        .write.parquet(f"{tmp_path}/quotes.parquet")
    found = t.longest_gaps(spark, str(tmp_path)).collect()
    assert [(r.position, r.quote_id, r.calendar_days) for r in found] == [(1, 21, 5), (2, 31, 5), (3, 11, 5), (4, 41, 5)]
