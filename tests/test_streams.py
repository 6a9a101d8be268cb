import pytest

from scriptorium.plans import sessions, streams
from scriptorium.sources.tables import read_table

from .conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_membership_equals_batch(spark, folder, tmp_path):
    root = data_dir(folder)
    got = streams.stream_membership(spark, root, out=str(tmp_path / "m"))
    want = sessions.replay_membership(spark, root, out=str(tmp_path / "b"))
    assert rows_of_spark(got) == rows_of_spark(want)
    (members,) = (tmp_path / "b").rglob("members")
    streamed = spark.read.parquet(str(tmp_path / "m" / "final_members"))
    assert rows_of_spark(streamed) == rows_of_spark(spark.read.parquet(str(members)).select(*streamed.columns))
    assert spark.read.parquet(str(tmp_path / "m" / "dropped_late")).first()[0] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_session_reuse_equals_batch(spark, folder, tmp_path):
    root = data_dir(folder)
    alerts = {r.seq: r for r in streams.stream_session_reuse(spark, root, out=str(tmp_path / "s")).collect()}
    replayed = sessions.replay_sessions(spark, root, out=str(tmp_path / "b")).where("outcome = 'reused'").collect()
    times = {r.seq: r.ts for r in read_table(spark, root, "session_events").select("seq", "ts").collect()}
    assert alerts and {(r.seq, r.ts, r.family_id) for r in alerts.values()} == {(r.seq, times[r.seq], r.family_id) for r in replayed}
    assert spark.read.parquet(str(tmp_path / "s" / "dropped_late")).first()[0] == 0


def test_repeat_flags_across_micro_batches(spark, tmp_path):
    """Made-up requests in three arrival files: a padded name that registers
    its trimmed spelling, a later exact repeat, a repeat inside one file, a
    reject and a tie on time broken by request id.  Flags are checked against
    a brute-force model of 'an earlier accepted request's trimmed name equals
    this raw name'."""
    import datetime as dt
    import json

    from scriptorium.streaming import orders as orders_stream

    t = dt.datetime(2026, 3, 1)

    def body(name):
        return json.dumps({"customerName": name, "items": [{"sku": "A", "unitPrice": 1.0, "quantity": 1}]})

    files = [
        [(1, t, body("  Ada ")), (2, t + dt.timedelta(seconds=1), body("Bob")), (3, t, None)],
        [(4, t + dt.timedelta(minutes=1), body("Ada")), (5, t + dt.timedelta(minutes=2), body("Bob")),
         (6, t + dt.timedelta(minutes=2), body("Cy")), (7, t + dt.timedelta(minutes=2), body("Cy"))],
        [(8, t + dt.timedelta(minutes=3), body("  Ada ")), (9, t + dt.timedelta(minutes=4), body(" "))],
    ]
    src = tmp_path / "arrivals"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string") \
            .coalesce(1).write.parquet(str(src / f"arrival-{i:05d}"))
    orders_stream.start(spark, str(src), str(tmp_path / "out"), str(tmp_path / "cp"), files_per_batch=1)
    got = {r.request_id: r.review_required for r in orders_stream.results(spark, str(tmp_path / "out")).collect()}

    accepted = [(rid, ts, json.loads(b)["customerName"]) for f in files for rid, ts, b in f
                if b is not None and json.loads(b)["customerName"].strip()]
    want = {rid: any((ts2, r2) < (ts, rid) and n2.strip() == n for r2, ts2, n2 in accepted)
            for rid, ts, n in accepted}
    assert got == want
    assert want == {1: False, 2: False, 4: True, 5: True, 6: False, 7: True, 8: False}


def test_first_arrivals_are_kept_by_a_native_aggregate(spark, tmp_path):
    """Made-up requests with odd rows in two micro-batches: a row that comes
    twice, one without an id, two without an arrival time, which count as the
    earliest, and rejects.  Only trimmed names of accepted requests are remembered,
    and by Spark's own aggregate: no row passes through Python."""
    import datetime as dt

    from scriptorium.streaming import orders as orders_stream

    t = dt.datetime(2026, 3, 1)

    def body(name):
        return f'{{"customerName": "{name}", "items": [{{"unitPrice": 1, "quantity": 1}}]}}'

    files = [
        [(1, t, body("Ada")), (1, t, body("Ada")), (None, t, body("Eve")), (2, None, body("Bob")), (3, t, "[]"), (4, t, "")],
        [(5, t, body("Ada ")), (6, None, body("Ada")), (7, t, body("Ada")), (8, t, body("Eve")), (9, None, body("Bob")),
         (10, t, body("Bob")), (11, t, '{"customerName": "Ada", "items": []}')],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string") \
            .coalesce(1).write.parquet(str(tmp_path / f"arrivals/{i}"))
    query = orders_stream.start(spark, str(tmp_path / "arrivals"), str(tmp_path / "out"), str(tmp_path / "cp"), files_per_batch=1)
    got = orders_stream.results(spark, str(tmp_path / "out")).select("request_id", "review_required").collect()
    assert sorted(map(tuple, got)) == [(1, False), (1, False), (2, False), (5, False), (6, False), (7, True), (8, False), (9, True), (10, True)]
    rejected = spark.read.parquet(str(tmp_path / "out/rejected")).select("request_id", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(3, "no_payload"), (4, "no_payload"), (11, "no_items")]
    (state,) = query.lastProgress["stateOperators"]
    assert (state["operatorName"], state["numRowsTotal"]) == ("stateStoreSave", 3)


def test_alerts_do_not_need_the_log_s_families_nor_order(spark, tmp_path):
    """A made-up session log in four files whose rows often name no family, and of
    which some present a token before the file that issues it.  Alerts equal
    the brute-force replay of the whole log."""
    import datetime as dt
    import random

    from scriptorium.streaming import arrivals
    from scriptorium.streaming import sessions as sessions_stream

    from .test_sessions import model_sessions

    rng, t, rows = random.Random(3), dt.datetime(2026, 1, 1), []
    for family in range(12):
        tokens, at = [f"{family}-0"], t + dt.timedelta(minutes=rng.randrange(600))
        rows.append((at, rng.choice([f"f{family}", None]), family, "login", None, tokens[0]))
        for i in range(1, 9):
            at += dt.timedelta(minutes=rng.randrange(1, 60))
            token = rng.choice([tokens[-1], tokens[-1], rng.choice(tokens)])
            tokens.append(f"{family}-{i}")
            rows.append((at, rng.choice([f"f{family}", None]), None, "refresh", token, tokens[-1]))
    rows += [(t + dt.timedelta(hours=3), None, None, "refresh", "never issued", "x"), (t + dt.timedelta(hours=4), None, None, "logout", None, None)]
    rows = [(i, *r) for i, r in enumerate(sorted(rows, key=lambda r: (r[0] + dt.timedelta(minutes=rng.choice([0, 0, 200])), str(r[5]))))]
    want = {seq for seq, (outcome, _) in model_sessions(rows).items() if outcome == "reused"}
    schema = "seq bigint, ts timestamp_ntz, family_id string, user_id bigint, op string, token_hash string, new_hash string"
    n = -(-len(rows) // 4)
    for i in range(4):
        spark.createDataFrame(rows[i * n:i * n + n], schema).write.parquet(f"{tmp_path}/in/slice-{i}")
        if i == 3:
            arrivals.end_of_log(spark, schema, "ts", f"{tmp_path}/in/end", dt.datetime(2026, 2, 1))
        sessions_stream.start(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = [r.seq for r in sessions_stream.alerts(spark, f"{tmp_path}/out").collect()]
    assert sorted(found) == sorted(want) and len(want) > 10


def test_many_families_share_few_state_entries(spark, tmp_path):
    """Made-up families that each present their first token twice, over three days;
    then the whole log is delivered again.  Each reuse is told once, the state holds
    bundles of families, and it is empty once all have been idle long enough."""
    import datetime as dt

    from scriptorium.sources.tables import SCHEMAS
    from scriptorium.streaming import arrivals
    from scriptorium.streaming import sessions as sessions_stream

    families = 2 * sessions_stream.BUNDLES
    log = spark.range(3 * families).selectExpr(
        "id AS seq", f"timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, 0, id % {families} * 120 + id div {families}) AS ts",
        f"concat('f', id % {families}) AS family_id", f"id % {families} AS user_id",
        f"if(id < {families}, 'login', 'refresh') AS op",
        f"if(id < {families}, NULL, concat(id % {families}, '-0')) AS token_hash", f"concat(id % {families}, '-', id div {families}) AS new_hash")

    def held(part):
        log.write.parquet(f"{tmp_path}/in/{part}")
        query = sessions_stream.start(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return [sum(op.numRowsTotal for op in p.stateOperators) for p in query.recentProgress]

    assert 0 < max(held("first")) <= sessions_stream.BUNDLES
    arrivals.end_of_log(spark, SCHEMAS["session_events"], "ts", f"{tmp_path}/in/end", dt.datetime(2026, 3, 1))
    assert held("again")[-1] == 0
    found = sessions_stream.alerts(spark, f"{tmp_path}/out").collect()
    assert sorted((r.seq, r.family_id, r.user_id) for r in found) == [(2 * families + i, f"f{i}", i) for i in range(families)]


def test_slices_hold_every_row_once_and_in_order(spark):
    from scriptorium.streaming.arrivals import slices

    log = spark.range(1000).selectExpr("id", "cast(sqrt(id) AS bigint) AS at")
    parts = [sorted(r.at for r in part.collect()) for part in slices(log, "at", 4)]
    assert len(parts) == 4 and sum(map(len, parts)) == 1000 and all(a[-1] < b[0] for a, b in zip(parts, parts[1:]))
    assert max(map(len, parts)) < 400
    assert [p.count() for p in slices(log.where("id < 0"), "at", 4)] == [0]
