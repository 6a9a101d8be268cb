import pytest
from pyspark.sql import functions as F

from scriptorium.operators.hierarchy import ancestor_pairs
from scriptorium.plans import reports, search
from scriptorium.sources.sinks import read_published

from .conftest import data_dir, rows_of_spark


def test_ancestors_leave_out_cycles_and_orphans(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 99), (8, 1)],
                                  "topic_id bigint, parent_id bigint")
    lines = {1: [1], 2: [2, 1], 3: [3, 2, 1], 4: [4, 3, 2, 1], 8: [8, 1]}
    got = ancestor_pairs(spark, nodes)
    assert sorted(map(tuple, got.collect())) == sorted((n, a) for n, line in lines.items() for a in line)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broken_references_are_listed(spark, folder, tmp_path):
    report = reports.reference_audit(spark, data_dir(folder), out=str(tmp_path / "audit"))
    listed = read_published(spark, str(tmp_path / "audit"), "broken_references").groupBy("reference") \
        .agg(F.sum("rows").alias("broken_rows"), F.count("key").alias("broken_keys"))
    assert rows_of_spark(listed) == rows_of_spark(report.where("broken_keys > 0").select(*listed.columns))


def test_a_search_reads_few_files(spark, tmp_path):
    """Files hold separate ranges of words, so a word's filter skips the others."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = search.build_search_index(spark, data_dir("sf0.01"), out=str(tmp_path / "i"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(tuple(r)[1:] for r in index.groupBy(F.col("_metadata.file_path")).agg(F.min("word"), F.max("word")).collect())
    assert len(files) > 4 and all(a[1] <= b[0] for a, b in zip(files, files[1:]))
    word, n = index.where("quotes_with_word BETWEEN 3 AND 9").select("word", "quotes_with_word").orderBy("word").first()
    found = search.search(index, word.upper())
    assert found.count() == n
    assert "In(word" in (plan := found._jdf.queryExecution().executedPlan().toString()) or "EqualTo(word" in plan


def test_recommendations_read_the_view_log_once(spark, tmp_path):
    """Made-up rows: repeated views, a view of no quote, one of a deleted quote,
    and two without a user, who have seen nothing as far as anyone knows."""
    rows = {
        "quotes": ("quote_id bigint, is_deleted boolean", [(1, False), (2, False), (3, False), (4, False), (5, True)]),
        "collection_items": ("collection_id bigint, quote_id bigint",
                             [(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (2, 5), (3, 4), (None, 1), (None, 4), (4, None), (4, 2)]),
        "quote_views": ("user_id bigint, quote_id bigint",
                        [(7, 1), (7, 1), (7, 2), (8, 5), (9, 4), (9, None), (None, 1), (None, 3)]),
    }
    for name, (schema, held) in rows.items():
        spark.createDataFrame(held, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = reports.recommend_quotes(spark, str(tmp_path))
    assert sorted(map(tuple, got.where("user_id IS NOT NULL").collect())) == [(7, 1, 3, 3), (7, 2, 4, 1), (9, 1, 1, 1)]
    assert sorted(tuple(r)[1:] for r in got.where("user_id IS NULL").collect()) == [(1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 4, 1)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [view_id") == 1
