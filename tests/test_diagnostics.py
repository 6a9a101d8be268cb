import datetime as dt
import re
import xml.etree.ElementTree as ET

import pytest

from scriptorium.plans import diagnostics as d

from .conftest import assert_same, data_dir, duck

REPORTS = "doc_id bigint, server string, captured_at timestamp_ntz, document string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(d.blocked_summary, d.BLOCKED_SUMMARY_SQL), (d.set_counter_values, d.SET_COUNTER_VALUES_SQL)],
                         ids=["blocked_summary", "set_counter_values"])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def parsed(root: str) -> list[tuple]:
    """Deadlocks by an XML parser: server, document, event, time and graph."""
    found = []
    for doc_id, server, document in duck(root).sql("SELECT doc_id, server, document FROM deadlock_reports").fetchall():
        try:
            events = list(ET.fromstring(document or ""))
        except ET.ParseError:
            continue
        found += [(server, doc_id, i, dt.datetime.fromisoformat(e.get("timestamp")).replace(tzinfo=None), e.find("data/value/deadlock"))
                  for i, e in enumerate(events) if e.get("name") == d.DEADLOCK]
    return found


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_edges_equal_those_of_an_xml_parser(spark, folder):
    root, want = data_dir(folder), set()
    for server, doc_id, i, ts, graph in parsed(root):
        victims = {v.get("id") for v in graph.findall("victim-list/victimProcess")}
        edges = {(k.tag, k.get("objectname"), w.get("id"), o.get("id")) for k in graph.find("resource-list")
                 for w in k.findall("waiter-list/waiter") for o in k.findall("owner-list/owner") if w.get("id") != o.get("id")}
        waits = {e[2:] for e in edges}
        want |= {(server, doc_id, i, ts, *e, (e[3], e[2]) in waits, e[2] in victims) for e in edges}
    found = d.wait_for_edges(spark, root).collect()
    assert {tuple(r) for r in found} == want and want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_newest_report_of_every_server(spark, folder):
    root, want = data_dir(folder), {}
    for server, doc_id, i, ts, graph in sorted(parsed(root), key=lambda r: (r[3], r[1], r[2])):
        want[server] = (doc_id, ts, [v.get("id") for v in graph.findall("victim-list/victimProcess")],
                        [int(p.get("spid")) for p in graph.findall("process-list/process")], [k.tag for k in graph.find("resource-list")])
    found = {r.server: (r.doc_id, r.ts, r.victims, [p.spid for p in r.processes], [k.kind for k in r.locks])
             for r in d.latest_xml_event(spark, root).collect()}
    assert found == want and want
    assert d.latest_xml_event(spark, root, since=dt.datetime(2030, 1, 1)).count() == 0


def test_odd_documents_have_no_events(spark, tmp_path):
    """Made-up documents: none, empty, cut short, and one event without a graph."""
    texts = [None, "", "<RingBufferTarget>", "<RingBufferTarget><event name=\"xml_deadlock_report\" timesta",
             '<RingBufferTarget><event name="xml_deadlock_report" timestamp="2026-03-01T10:00:00.000Z"/></RingBufferTarget>']
    spark.createDataFrame([(i, "a", None, x) for i, x in enumerate(texts)], REPORTS).write.parquet(f"{tmp_path}/deadlock_reports.parquet")
    assert d.wait_for_edges(spark, str(tmp_path)).count() == 0
    (newest,) = d.latest_xml_event(spark, str(tmp_path)).collect()
    assert (newest.doc_id, newest.ts, newest.victims) == (4, dt.datetime(2026, 3, 1, 10), [])


def test_bulky_parts_are_not_read():
    assert not re.search("stackFrames|executionStack|inputbuf", d.RING_BUFFER_SCHEMA)


def test_the_last_transaction_to_commit_wins(spark, tmp_path):
    log = [(1, 1, "set", 1, 10), (2, 2, "set", 1, 20), (3, 2, "set", 1, 21), (4, 2, "commit", None, None), (5, 1, "commit", None, None),
           (6, 3, "set", 1, 30), (7, 3, "rollback", None, None), (8, 4, "set", 2, 40), (9, 5, "set", 3, 50), (10, 5, "commit", None, None)]
    spark.createDataFrame([(s, None, *rest) for s, *rest in log + log[:4]],
                          "seq bigint, ts timestamp_ntz, txn_id bigint, op string, quote_id bigint, like_count bigint") \
        .write.parquet(f"{tmp_path}/counter_log.parquet")
    spark.range(1, 3).selectExpr("id AS quote_id", "1L AS author_id", "'a' AS author", "1L AS category_id", "'t' AS text",
                                 "timestamp_ntz'2026-01-01' AS created_at", "false AS is_deleted", "'1' AS owner_id", "7L AS like_count") \
        .write.parquet(f"{tmp_path}/quotes.parquet")
    assert {tuple(r) for r in d.set_counter_values(spark, str(tmp_path)).collect()} == {(1, 10), (2, 7)}
