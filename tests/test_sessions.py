import datetime as dt

import pytest

from scriptorium.plans import sessions as s

from .conftest import assert_same, data_dir, duck

CASES = [
    (s.token_status, s.TOKEN_STATUS_SQL),
    (s.match_presented_tokens, s.MATCH_PRESENTED_TOKENS_SQL),
    (s.revoke_reused_families, s.REVOKE_REUSED_FAMILIES_SQL),
    (s.token_snapshot_diff, s.TOKEN_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def model_step(store, ts, fam, user, op, h, new):
    """One event of the brute-force replay on a store the caller keeps;
    returns (outcome, family)."""
    if op == "login":
        if new is not None:
            store[new] = {"fam": fam, "user": user, "exp": ts + dt.timedelta(days=7), "rev": None}
        return "issued", fam
    tok = store.get(h) if h is not None else None
    if tok is None:
        return "unknown", None
    if op == "logout":
        tok["rev"] = tok["rev"] or ts
        return "logged_out", tok["fam"]
    if tok["rev"] is not None:
        for t in store.values():
            if t["fam"] is not None and t["fam"] == tok["fam"] and t["rev"] is None:
                t["rev"] = ts
        return "reused", tok["fam"]
    if tok["exp"] <= ts:
        return "expired", tok["fam"]
    tok["rev"] = ts
    if new is not None:
        store[new] = {"fam": tok["fam"], "user": tok["user"], "exp": ts + dt.timedelta(days=7), "rev": None}
    return "rotated", tok["fam"]


def model_sessions(rows, store=None):
    """Brute-force replay over the whole log with one global store."""
    store = {} if store is None else store
    return {seq: model_step(store, ts, fam, user, op, h, new)
            for seq, ts, fam, user, op, h, new in sorted(rows, key=lambda r: (r[1], r[0]))}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_replay_sessions_matches_model(spark, folder, tmp_path):
    from scriptorium.sources.sinks import read_published

    root = data_dir(folder)
    rows = duck(root).sql("SELECT seq, ts, family_id, user_id, op, token_hash, new_hash FROM session_events").fetchall()
    store = {}
    want = model_sessions(rows, store)
    got = {r.seq: (r.outcome, r.family_id) for r in s.replay_sessions(spark, root, out=str(tmp_path / "r")).collect()}
    assert got == want
    tokens = read_published(spark, str(tmp_path / "r" / "tables"), "tokens").collect()
    assert {r.token_hash: (r.family_id, r.user_id, r.expires_at, r.revoked_at) for r in tokens} == {
        h: (t["fam"], t["user"], t["exp"], t["rev"]) for h, t in store.items()}


def test_a_last_part_without_tokens_keeps_its_types():
    """A made-up log of more than 10,000 logouts fills a whole batch of output and
    leaves none for the last one."""
    import pandas as pd

    from scriptorium.operators import replay

    n = 10_001
    log = pd.DataFrame({"group": "g", "seq": range(n), "op": "logout", "family_id": None, "user_id": None, "token_hash": "h",
                        "new_hash": None, "ts": pd.Timestamp(2026, 1, 1)})
    parts = list(replay._session_partition(dt.timedelta(days=7))(iter([log])))
    assert [len(p) for p in parts] == [n, 0] and parts[-1]["expires_at"].dtype == object


def model_membership(collections, items, commands, cap=50):
    members = {c: set() for c in collections}
    for c, q in items:
        if c in members:
            members[c].add(q)
    seen, out = set(), {}
    for seq, ts, c, op, q in sorted(commands, key=lambda r: (r[1], r[0])):
        if seq in seen:
            continue
        seen.add(seq)
        if c not in members:
            out[seq] = "unknown_collection"
        elif op == "add":
            m = members[c]
            out[seq] = "full" if len(m) >= cap else "duplicate" if q in m else "added"
            if out[seq] == "added":
                m.add(q)
        else:
            out[seq] = "removed" if q in members[c] else "not_member"
            members[c].discard(q)
    return out, members


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_membership_matches_model(spark, folder, tmp_path):
    root = data_dir(folder)
    con = duck(root)
    want, members = model_membership(
        [r[0] for r in con.sql("SELECT collection_id FROM quote_collections").fetchall()],
        con.sql("SELECT collection_id, quote_id FROM collection_items").fetchall(),
        con.sql("SELECT seq, ts, collection_id, op, quote_id FROM membership_commands").fetchall())
    got = {r.seq: r.outcome for r in s.replay_membership(spark, root, out=str(tmp_path / "m")).collect()}
    assert got == want
    from scriptorium.sources.sinks import read_published
    final = read_published(spark, str(tmp_path / "m" / "tables"), "members").collect()
    assert sorted((r.collection_id, r.quote_id) for r in final) == sorted(
        (c, q) for c, qs in members.items() for q in qs)


def test_small_cap(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    coll = spark.createDataFrame([(1, "c", "u", t)], "collection_id bigint, name string, owner_id string, created_at timestamp_ntz")
    items = spark.createDataFrame([(1, 1, 10, t)], "item_id bigint, collection_id bigint, quote_id bigint, added_at timestamp_ntz")
    cmds = spark.createDataFrame(
        [(1, t + dt.timedelta(seconds=1), 1, "add", 11), (2, t + dt.timedelta(seconds=2), 1, "add", 12),
         (3, t + dt.timedelta(seconds=3), 1, "add", 10), (4, t + dt.timedelta(seconds=4), 1, "remove", 99),
         (5, t + dt.timedelta(seconds=5), 1, "remove", 10), (6, t + dt.timedelta(seconds=6), 1, "add", 10),
         (7, t + dt.timedelta(seconds=7), 2, "add", 1), (7, t + dt.timedelta(seconds=7), 2, "add", 1)],
        "seq bigint, ts timestamp_ntz, collection_id bigint, op string, quote_id bigint")
    from scriptorium.operators.replay import replay_membership
    got = {r.seq: r.outcome for r in replay_membership(coll, items, cmds, cap=2).where("kind = 'outcome'").collect()}
    assert got == {1: "added", 2: "full", 3: "full", 4: "not_member", 5: "removed", 6: "added",
                   7: "unknown_collection"}


def test_token_store_matches_model_on_random_logs():
    """Made-up session logs over a few hashes and families, so that tokens are
    reused, re-issued under another family, expire and are logged out; the
    store's outcomes and final revocation times must equal the brute-force
    model's."""
    import random

    from scriptorium.operators.replay import TokenStore

    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    for _ in range(300):
        rows = []
        for seq in range(rng.randint(1, 40)):
            op = rng.choice(["login", "refresh", "refresh", "logout"])
            ts = t0 + dt.timedelta(days=rng.randint(0, 20), seconds=rng.randint(0, 3))
            h = None if op == "login" else rng.choice(["h0", "h1", "h2", "h3", "h4", None])
            new = None if op == "logout" else rng.choice(["h0", "h1", "h2", "h3", "h4"])
            rows.append((seq, ts, rng.choice(["f1", "f2", None]), 1, op, h, new))
        ref = {}
        want = model_sessions(rows, ref)
        store, got = TokenStore(dt.timedelta(days=7)), {}
        for seq, ts, fam, user, op, h, new in sorted(rows, key=lambda r: (r[1], r[0])):
            got[seq] = store.apply(op, ts, fam, user, h, new)
        assert got == want
        assert {k: v[3] for k, v in store.tokens.items()} == {k: v["rev"] for k, v in ref.items()}


def test_a_busy_collection_is_not_one_task(spark):
    """A made-up log in which one collection gets 40% of all commands, on fewer
    quotes than fit: all its outcomes are told without a replay in order.  The
    others get fuller than they may, so part of them is replayed."""
    import random

    from scriptorium.operators.replay import foretell_membership, replay_membership

    rng, t = random.Random(1), dt.datetime(2026, 1, 1)
    commands = []
    for seq in range(6000):
        c = 0 if rng.random() < 0.4 else rng.randrange(1, 8)
        commands.append((seq, t + dt.timedelta(minutes=seq + rng.choice([0, 0, 90])), c, rng.choice(["add", "add", "remove"]),
                         rng.randrange(9 if c == 0 else 30)))
    held = [(c, q) for c in range(8) for q in range(5)]
    frames = (spark.createDataFrame([(c,) for c in range(7)], "collection_id bigint"), spark.createDataFrame(held, "collection_id bigint, quote_id bigint"),
              spark.createDataFrame(commands, "seq bigint, ts timestamp_ntz, collection_id bigint, op string, quote_id bigint"))
    told = foretell_membership(*frames, cap=10).collect()
    assert {r.collection_id for r in told if r.outcome is None} == set(range(1, 7))
    want, members = model_membership(range(7), held, commands, cap=10)
    assert all(r.outcome in (None, want[r.seq]) for r in told)
    found = replay_membership(*frames, cap=10).collect()
    assert {r.seq: r.outcome for r in found if r.kind == "outcome"} == want and "full" in want.values()
    assert sorted((r.collection_id, r.quote_id) for r in found if r.kind == "member") == sorted((c, q) for c, qs in members.items() for q in qs)


def test_only_ranges_that_differ_are_compared(spark):
    before = spark.range(5000).selectExpr("id", "cast(id % 7 AS string) AS name", "nullif(id % 3, 0) AS seen_at")
    changed = before.selectExpr("id", "name", "if(id = 2345, null, seen_at) AS seen_at")
    assert [r[0] for r in s.changed_ranges(before, changed, "id", 100).collect()] == [23]
    assert [tuple(r) for r in s.snapshot_diff(before, changed, "id", "seen_at", 100).collect()] == [(2345, "changed", 2, None)]
    moved = before.where("id != 17").unionByName(before.where("id = 17").selectExpr("id + 5000 AS id", "name", "seen_at"))
    assert {tuple(r)[:2] for r in s.snapshot_diff(before, moved, "id", "seen_at", 100).collect()} == {(17, "removed"), (5017, "added")}
    assert s.snapshot_diff(before, before.select("*"), "id", "seen_at", 100).count() == 0
