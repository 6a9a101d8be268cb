import pytest
from pyspark.sql import functions as F

from scriptorium.plans import collections as c
from scriptorium.plans import diagnostics, privacy
from scriptorium.plans import quote_changes as q
from scriptorium.sources.sinks import read_published

from .conftest import assert_same, data_dir, duck

CASES = [
    (c.validate_collections, c.VALIDATE_COLLECTIONS_SQL),
    (c.collection_rows, c.COLLECTION_ROWS_SQL),
    (c.collection_item_counts, c.COLLECTION_ITEM_COUNTS_SQL),
    (c.cascade_delete_collections, c.CASCADE_DELETE_COLLECTIONS_SQL),
    (q.validate_quotes, q.VALIDATE_QUOTES_SQL),
    (q.append_quotes_with_identity, q.APPEND_QUOTES_WITH_IDENTITY_SQL),
    (q.insert_missing_authors, q.INSERT_MISSING_AUTHORS_SQL),
    (q.evolve_quotes_schema, q.EVOLVE_QUOTES_SCHEMA_SQL),
    (q.apply_like_increments, q.APPLY_LIKE_INCREMENTS_SQL),
    (q.authorize_quote_deletes, q.AUTHORIZE_QUOTE_DELETES_SQL),
    (q.soft_delete_quotes, q.SOFT_DELETE_QUOTES_SQL),
    (q.repair_author_links, q.REPAIR_AUTHOR_LINKS_SQL),
    (privacy.erase_users, privacy.ERASE_USERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collection_details_against_flat_rows(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    got = {r.collection_id: r for r in c.collection_details(spark, root).collect()}
    counts = dict(con.sql("SELECT c.collection_id, count(i.item_id) FROM quote_collections c "
                          "LEFT JOIN collection_items i USING (collection_id) GROUP BY 1").fetchall())
    lists = {}
    names = dict(con.sql("SELECT collection_id, name FROM quote_collections").fetchall())
    for cid, *item in con.sql(
            "SELECT i.collection_id, q.quote_id, i.added_at, q.author, q.text FROM collection_items i "
            "JOIN quotes q ON q.quote_id = i.quote_id AND NOT q.is_deleted "
            "ORDER BY i.collection_id, i.added_at, i.item_id").fetchall():
        lists.setdefault(cid, []).append(tuple(item))
    assert set(got) == set(counts)
    for cid, row in got.items():
        assert row.item_count == counts[cid] and row.name == names[cid]
        assert [(x.quote_id, x.added_at, x.author, x.text) for x in row["items"]] == lists.get(cid, [])
        assert row.item_count >= len(row["items"])


def test_validation_boundaries(spark):
    import datetime as dt
    from scriptorium.plans.quote_changes import checked_quotes
    # Invented quotes, made up for this test.
    rows = [(1, "a" * 200, "t", "u"), (2, "a" * 201, "t", "u"), (3, "x", "b" * 1000, "u"),
            (4, "x", "b" * 1001, "u"), (5, None, None, "u"), (6, "  x\t", " t ", " "),
            (7, "x", "\U0001F600" * 500, "u"), (8, "x", "\U0001F600" * 501, "u")]
    df = spark.createDataFrame([(i, 0, a, None, t, dt.datetime(2026, 1, 1), False, o, 0) for i, a, t, o in rows],
                               "quote_id bigint, author_id bigint, author string, category_id bigint, text string, "
                               "created_at timestamp_ntz, is_deleted boolean, owner_id string, like_count bigint")
    got = {r.quote_id: (r.error, r._author) for r in checked_quotes(df).collect()}
    assert got[1][0] is None and got[2][0] == "author_length"
    assert got[3][0] is None and got[4][0] == "text_length"
    assert got[5][0] == "author_required" and got[6] == ("owner_required", "x")
    assert got[7][0] is None and got[8][0] == "text_length"


def test_snapshot_is_published(spark, tmp_path):
    from scriptorium.sources.sinks import read_published
    root = data_dir("sf0.001")
    q.soft_delete_quotes(spark, root, out=str(tmp_path / "snap"))
    snap = read_published(spark, str(tmp_path / "snap"), "quotes")
    base = spark.read.parquet(f"{root}/quotes.parquet")
    assert snap.count() == base.count()
    assert snap.where(F.col("is_deleted")).count() >= base.where(F.col("is_deleted")).count()


def as_stored(spark, published: str, to: str, names: list[str]) -> str:
    """A folder with the newest published snapshots under the stored tables' names."""
    for name in names:
        read_published(spark, published, name).write.parquet(f"{to}/{name}.parquet")
    return to


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_users_stay_erased(spark, folder, tmp_path):
    root = data_dir(folder)
    first = {r.table_name: r for r in privacy.erase_users(spark, root, out=str(tmp_path / "a")).collect()}
    again = as_stored(spark, str(tmp_path / "a"), str(tmp_path / "again"), list(first))
    for r in privacy.erase_users(spark, again, out=str(tmp_path / "b")).collect():
        assert (r.removed, r.cleared, r.kept) == (0, 0, first[r.table_name].cleared + first[r.table_name].kept)
    assert first["quote_views"].removed and first["quotes"].cleared and first["api_requests"].cleared
    quotes = read_published(spark, str(tmp_path / "a"), "quotes")
    assert quotes.columns == spark.read.parquet(f"{root}/quotes.parquet").columns


def test_repaired_links_are_not_repaired_again(spark, tmp_path):
    root = data_dir("sf0.01")
    first = q.repair_author_links(spark, root, out=str(tmp_path / "a")).collect()
    again = as_stored(spark, str(tmp_path / "a"), str(tmp_path / "again"), ["quotes"])
    spark.read.parquet(f"{root}/authors.parquet").write.parquet(f"{again}/authors.parquet")
    left = {tuple(r) for r in q.repair_author_links(spark, again, out=str(tmp_path / "b")).collect()}
    assert left == {tuple(r) for r in first if r.new_author_id is None} and len(left) < len(first)


def test_a_change_replaces_only_the_ranges_it_touches(spark, tmp_path):
    """One made-up like on one quote replaces one of many folders; all logged
    changes together give what a whole new snapshot has."""
    from scriptorium.operators.layout import write_ranges

    root, stored = data_dir("sf0.01"), str(tmp_path / "stored")
    write_ranges(spark.read.parquet(f"{root}/quotes.parquet"), "quote_id", stored, width=100)

    def folders() -> dict:
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "stored").rglob("*.parquet")}

    before = folders()
    spark.read.parquet(f"{root}/api_requests.parquet").limit(1).withColumns({
        "method": F.lit("POST"), "path": F.lit("/api/quotes/250/like"), "status": F.lit(200)}).write.parquet(f"{tmp_path}/one/api_requests.parquet")
    liked = dict(map(tuple, q.apply_like_increments(spark, f"{tmp_path}/one", stored=stored).collect()))
    changed = {f.parent.name for f in set(folders()) ^ set(before)}
    assert changed == {"key_range=2"} and len(before) > 10
    was = dict(map(tuple, spark.read.parquet(f"{root}/quotes.parquet").select("quote_id", "like_count").collect()))
    assert liked == {**was, 250: was[250] + 1}

    q.soft_delete_quotes(spark, root, stored=stored)
    counters = diagnostics.set_counter_values(spark, root, stored=stored)
    whole = diagnostics.set_counter_values(spark, root, out=str(tmp_path / "whole"))
    differ = {tuple(r)[0] for r in counters.subtract(whole).collect()}
    assert differ <= {250}
    q.soft_delete_quotes(spark, root, out=str(tmp_path / "deleted"))
    ids = [{r.quote_id for r in t.where("is_deleted").collect()} for t in (read_published(spark, str(tmp_path / "deleted"), "quotes"), spark.read.parquet(stored))]
    assert ids[0] == ids[1]
