import pytest

from scriptorium.plans import cohorts as c

from .conftest import assert_same, data_dir, duck

CASES = [
    (c.category_roots, c.CATEGORY_ROOTS_SQL),
    (c.cohort_intersect, c.COHORT_INTERSECT_SQL),
    (c.cohort_overlap, c.COHORT_OVERLAP_SQL),
    (c.union_distinct_tags, c.UNION_DISTINCT_TAGS_SQL),
    (c.union_all_counts, c.UNION_ALL_COUNTS_SQL),
    (c.set_precedence, c.SET_PRECEDENCE_SQL),
    (c.untagged_authors, c.UNTAGGED_AUTHORS_SQL),
    (c.untagged_quote_lists, c.UNTAGGED_QUOTE_LISTS_SQL),
    (c.tag_coverage_counts, c.TAG_COVERAGE_COUNTS_SQL),
    (c.reconcile_untagged, c.RECONCILE_UNTAGGED_SQL),
    (c.null_key_contrast, c.NULL_KEY_CONTRAST_SQL),
    (c.union_positional, c.UNION_POSITIONAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_depth_limit_and_dirty_trees(spark):
    rows = [(1, "category", "a", None), (2, "category", "b", 1), (3, "category", "c", 99),
            (4, "category", "d", 3), (5, "category", "e", 6), (6, "category", "f", 5),
            (7, "category", "g", 7)]
    chain = [(100 + i, "category", f"n{i}", (100 + i - 1) if i else None) for i in range(52)]
    topics = spark.createDataFrame(rows + chain, "topic_id bigint, kind string, name string, parent_id bigint")
    from scriptorium.operators.hierarchy import hierarchy_roots
    got = {r.topic_id: (r.root_id, r.depth) for r in
           hierarchy_roots(spark, topics.select("topic_id", "parent_id"), max_depth=50).collect()}
    assert got[1] == (1, 1) and got[2] == (1, 2)
    assert not {3, 4, 5, 6, 7} & got.keys()
    assert got[149] == (100, 50) and 150 not in got and 151 not in got
