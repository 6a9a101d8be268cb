import pytest

from scriptorium.plans import catalogue as c

from .conftest import assert_same, data_dir, duck

CASES = [
    (c.author_latest_quote, c.AUTHOR_LATEST_QUOTE_SQL),
    (c.quote_author_exists, c.QUOTE_AUTHOR_EXISTS_SQL),
    (c.quotes_by_author, c.QUOTES_BY_AUTHOR_SQL),
    (c.paginate_quotes, c.PAGINATE_QUOTES_SQL),
    (c.distinct_live_authors, c.DISTINCT_LIVE_AUTHORS_SQL),
    (c.author_text_totals, c.AUTHOR_TEXT_TOTALS_SQL),
    (c.find_author_ignore_case, c.FIND_AUTHOR_IGNORE_CASE_SQL),
    (c.lookup_quotes, c.LOOKUP_QUOTES_SQL),
    (c.quote_tag_pairs, c.QUOTE_TAG_PAIRS_SQL),
    (c.birth_year_buckets, c.BIRTH_YEAR_BUCKETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_flagship_counts(spark):
    df = c.author_latest_quote(spark, data_dir("sf0.01"))
    assert df.columns == ["author_id", "full_name", "live_count", "latest_quote_id",
                          "latest_text", "latest_created_at"]


def test_invalid_page_is_empty(spark):
    assert c.paginate_quotes(spark, data_dir("sf0.001"), page=0).count() == 0
    assert c.paginate_quotes(spark, data_dir("sf0.001"), size=101).count() == 0
    assert c.paginate_quotes(spark, data_dir("sf0.001"), page=10_000, size=100).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deep_pages_match_a_slice_of_all_live_quotes(spark, folder):
    """Pages served by counting id blocks equal the
    brute-force slice of every live quote in id order, for blocks smaller and
    larger than a page, pages straddling block edges, the last partial page
    and a page past the end."""
    root = data_dir(folder)
    live = duck(root).sql("SELECT quote_id, author, text FROM quotes WHERE NOT is_deleted ORDER BY quote_id") \
        .fetchall()
    n = len(live)
    for size, block in [(25, 7), (25, 1000), (100, 64), (1, 3)]:
        last_page = (n + size - 1) // size
        for page in sorted({1, 2, 3, last_page // 2, last_page, last_page + 1}):
            got = c.paginate_quotes(spark, root, page=page, size=size, block=block) \
                .orderBy("position").collect()
            want = [(i + 1, *row, n) for i, row in enumerate(live)][(page - 1) * size:page * size]
            assert [tuple(r) for r in got] == want, (size, block, page)
