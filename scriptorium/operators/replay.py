"""Ordered folds per key: collection membership with a cap, and refresh-token
sessions with rotation and reuse detection.

Whether a command succeeds depends on which earlier commands of the same key
succeeded, so these are sequential by nature, but for collections that can't be
full: there the command before on the same quote decides.  Each key's other events are brought
together by one shuffle and sorted by (key, time, sequence); a pandas
function then streams through its partition keeping state for the current
key only, so memory stays bounded by one key's state (at most ``cap``
members, or one token family), not by the number of events.

The per-key state machines are plain Python and are shared with the
streaming jobs, which keep the same state between micro-batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hierarchy import cut_lineage, hierarchy_roots
from .sequence import neighbours_within, number_within, time_bucket

ADD, REMOVE = "add", "remove"


class Membership:
    """Members of one collection, at most ``cap`` of them."""

    def __init__(self, known: bool, members=(), cap: int = 50):
        self.known = known
        self.members = set(members)
        self.cap = cap

    def apply(self, op: str, quote_id: int) -> str:
        if not self.known:
            return "unknown_collection"
        if op == ADD:
            if len(self.members) >= self.cap:
                return "full"
            if quote_id in self.members:
                return "duplicate"
            self.members.add(quote_id)
            return "added"
        if quote_id not in self.members:
            return "not_member"
        self.members.discard(quote_id)
        return "removed"


MEMBERSHIP_FOLD_SCHEMA = ("kind string, seq bigint, collection_id bigint, op string, "
                          "quote_id bigint, outcome string")


def _membership_partition(cap: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, out = None, None, []
        for pdf in batches:
            # Plain lists per column: iterating them is several times faster
            # than row tuples, which matters for a collection with a large
            # share of the commands.
            columns = [pdf[c].tolist() for c in ("collection_id", "kind", "quote_id", "seq", "op")]
            for cid, kind, quote, seq, op in zip(*columns):
                if cid != current:
                    if state is not None and state.known:
                        out.extend(("member", 0, current, None, q, None) for q in sorted(state.members))
                    current, state = cid, Membership(False, cap=cap)
                if kind == 0:
                    state.known = True
                elif kind == 1:
                    state.members.add(int(quote))
                else:
                    quote = int(quote)
                    out.append(("outcome", int(seq), current, op, quote, state.apply(op, quote)))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["kind", "seq", "collection_id", "op", "quote_id", "outcome"])
                out = []
        if state is not None and state.known:
            out.extend(("member", 0, current, None, q, None) for q in sorted(state.members))
        yield pd.DataFrame(out, columns=["kind", "seq", "collection_id", "op", "quote_id", "outcome"])
    return fold


def foretell_membership(collections: DataFrame, items: DataFrame, commands: DataFrame, cap: int = 50) -> DataFrame:
    """The distinct commands with ``outcome`` wherever it needs no replay, else NULL.

    As long as a collection can't have been full, each of its quotes is on its
    own: it is a member if the last command for it was an add.  How many quotes
    were last added bounds the number of members, so a collection's commands up to
    the first add that meets ``cap`` of them are told by the command before.
    Both steps work in hours of a key, so no task sees all of a collection.
    """
    pair, order, hour = ["collection_id", "quote_id"], ["ts", "seq"], time_bucket("ts", 3600)
    initial = items.select(*pair).distinct()
    told = neighbours_within(commands.dropDuplicates(["seq"]).select("seq", "ts", *pair, "op"), pair, order, hour, {"last_op": ("op", 1)}) \
        .join(initial.withColumn("initial", F.lit(True)), pair, "left") \
        .join(collections.select("collection_id").distinct().withColumn("known", F.lit(True)), "collection_id", "left") \
        .join(initial.groupBy("collection_id").agg(F.count("*").alias("members")), "collection_id", "left") \
        .withColumn("member", F.coalesce(F.col("last_op") == ADD, "initial", F.lit(False)))
    adds = F.col("op") == ADD
    change = F.when(adds & ~F.col("member"), 1).when(~adds & F.col("member"), -1).otherwise(0)
    told = number_within(told, ["collection_id"], order, hour, running={"changed": change})
    full = F.coalesce("members", F.lit(0)) + F.col("changed") - change >= cap
    told = cut_lineage(told.sparkSession, told.withColumn("full", adds & full & F.col("known")))
    first = told.where("full").groupBy("collection_id").agg(F.min(F.struct(*order)).alias("first_full"))
    outcome = F.when(F.col("known").isNull(), "unknown_collection").when(F.struct(*order) >= F.col("first_full"), None) \
        .when(adds, F.when(F.col("member"), "duplicate").otherwise("added")).when(F.col("member"), "removed").otherwise("not_member")
    return told.join(first, "collection_id", "left").select("seq", "ts", *pair, "op", outcome.alias("outcome"))


def replay_membership(collections: DataFrame, items: DataFrame, commands: DataFrame, cap: int = 50
                      ) -> DataFrame:
    """Apply the commands per collection in (ts, seq) order, starting from the
    distinct quote ids of its items.  Redelivered commands (same seq) count
    once.  Output rows of kind 'outcome' (one per distinct seq) and 'member'
    (the final members).

    Only what follows a collection's first chance of being full is folded in
    order, from the members it has by then."""
    pair = ["collection_id", "quote_id"]
    told = cut_lineage(commands.sparkSession, foretell_membership(collections, items, commands, cap))
    open_ = told.where("outcome IS NULL")
    last = told.where("outcome IS NOT NULL").groupBy(*pair).agg(F.max_by("op", F.struct("ts", "seq")).alias("last_op"))
    known = collections.select("collection_id").distinct()
    members = items.select(*pair).distinct().withColumn("initial", F.lit(True)).join(last, pair, "full_outer") \
        .where(F.coalesce(F.col("last_op") == ADD, "initial")).join(known, "collection_id").select(*pair)
    full = open_.select("collection_id").distinct()
    # Unused ids are 0: a null would turn pandas' whole column into floats.
    unused, none = F.lit(0).cast("bigint"), F.lit(None)
    events = full.select("collection_id", F.lit(0).alias("kind"), unused.alias("quote_id"), none.cast("timestamp_ntz").alias("ts"),
                         unused.alias("seq"), none.cast("string").alias("op")) \
        .unionByName(members.join(full, "collection_id", "left_semi").select(
            "*", F.lit(1).alias("kind"), none.cast("timestamp_ntz").alias("ts"), unused.alias("seq"), none.cast("string").alias("op"))) \
        .unionByName(open_.select(*pair, F.lit(2).alias("kind"), "ts", "seq", "op")) \
        .repartition("collection_id").sortWithinPartitions("collection_id", "kind", "ts", "seq")
    return events.mapInPandas(_membership_partition(cap), MEMBERSHIP_FOLD_SCHEMA) \
        .unionByName(told.where("outcome IS NOT NULL").select(F.lit("outcome").alias("kind"), "seq", *pair, "op", "outcome")) \
        .unionByName(members.join(full, "collection_id", "left_anti").select(
            F.lit("member").alias("kind"), unused.alias("seq"), *pair, none.cast("string").alias("op"), none.cast("string").alias("outcome")))


# ---------------------------------------------------------------------------
# Refresh-token sessions

TOKEN_COLUMNS = ["token_hash", "family_id", "user_id", "expires_at", "revoked_at", "replaced_by_hash"]


class TokenStore:
    """Tokens of one family group: hash -> [family, user, expires, revoked, replaced_by].

    ``live`` indexes the tokens of each family that were unrevoked when stored,
    so revoking a family on reuse touches that family's tokens once, not the
    whole store on every reuse.
    """

    def __init__(self, ttl: dt.timedelta):
        self.ttl = ttl
        self.tokens: dict[str, list] = {}
        self.live: dict[str, set[str]] = {}

    def load(self, token_hash, family, user, expires, revoked, replaced_by) -> None:
        """Store one token (a new one, or one restored from saved state)."""
        self.tokens[token_hash] = [family, user, expires, revoked, replaced_by]
        if revoked is None and family is not None:
            self.live.setdefault(family, set()).add(token_hash)

    def apply(self, op: str, ts, family, user, token_hash, new_hash) -> tuple[str, object]:
        """Apply one event; returns (outcome, family of the token concerned)."""
        if op == "login":
            if new_hash is not None:
                self.load(new_hash, family, user, ts + self.ttl, None, None)
            return "issued", family
        stored = self.tokens.get(token_hash) if token_hash is not None else None
        if stored is None:
            return "unknown", None
        fam = stored[0]
        if op == "logout":
            if stored[3] is None:
                stored[3] = ts
            return "logged_out", fam
        if stored[3] is not None:
            if fam is not None:
                for h in self.live.pop(fam, ()):
                    tok = self.tokens.get(h)
                    if tok is not None and tok[0] == fam and tok[3] is None:
                        tok[3] = ts
            return "reused", fam
        if stored[2] <= ts:
            return "expired", fam
        stored[3] = ts
        stored[4] = new_hash
        if new_hash is not None:
            self.load(new_hash, fam, stored[1], ts + self.ttl, None, None)
        return "rotated", fam

    def rows(self):
        for h, (fam, user, exp, rev, rep) in self.tokens.items():
            yield h, fam, user, exp, rev, rep


SESSION_FOLD_SCHEMA = ("kind string, seq bigint, op string, outcome string, family_id string, "
                       "token_hash string, user_id bigint, expires_at timestamp_ntz, revoked_at timestamp_ntz, "
                       "replaced_by_hash string")
_SESSION_COLS = ["kind", "seq", "op", "outcome", "family_id", "token_hash", "user_id", "expires_at",
                 "revoked_at", "replaced_by_hash"]


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def whole_numbers(rows: list[tuple], columns: list[str], *ids: str) -> pd.DataFrame:
    """Rows as a frame whose ``ids``, where some are missing, stay exact, and
    whose other columns keep Python's types, also when there are no rows."""
    numbers = {c: pd.array([row[columns.index(c)] for row in rows], dtype="Int64") for c in ids}
    rest = [None if c in ids else i for i, c in enumerate(columns)]
    return pd.DataFrame({c: numbers[c] if i is None else pd.Series([row[i] for row in rows], dtype=object)
                         for c, i in zip(columns, rest)})


def _session_partition(ttl: dt.timedelta):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, store, out = object(), None, []

        def flush_tokens():
            for h, fam, user, exp, rev, rep in store.rows():
                out.append(("token", 0, None, None, fam, h, user, exp, rev, rep))

        for pdf in batches:
            columns = [pdf[c].tolist() for c in ("group", "seq", "op", "family_id", "user_id", "token_hash",
                                                 "new_hash")]
            times = [t.to_pydatetime() for t in pdf["ts"]]
            for (group, seq, op, family, user, token_hash, new_hash), ts in zip(zip(*columns), times):
                if group != current:
                    if store is not None:
                        flush_tokens()
                    current, store = group, TokenStore(ttl)
                user = _none(user)
                outcome, fam = store.apply(op, ts, _none(family), None if user is None else int(user),
                                           _none(token_hash), _none(new_hash))
                out.append(("event", int(seq), op, outcome, fam, None, None, None, None, None))
            if len(out) >= 10_000:
                yield whole_numbers(out, _SESSION_COLS, "user_id")
                out = []
        if store is not None:
            flush_tokens()
        yield whole_numbers(out, _SESSION_COLS, "user_id")
    return fold


def session_groups(spark, events: DataFrame) -> DataFrame:
    """Add ``group``: the family a session event belongs to.

    A login issues a hash and a refresh links the presented hash to a new one,
    so every hash hangs in a tree whose root is the login (or a hash never
    issued in the log).  Pointer jumping finds each hash's root; the group is
    the root login's family id, else the root hash.  Events of one family thus
    meet in one group even where the log omits their family id.
    """
    issued = events.where(F.col("new_hash").isNotNull()).select(
        F.col("new_hash").alias("node"),
        F.when(F.col("op") == "login", F.lit(None)).otherwise(F.col("token_hash")).alias("parent"))
    presented = events.where(F.col("token_hash").isNotNull()).select(
        F.col("token_hash").alias("node"), F.lit(None).cast("string").alias("parent"))
    orphan_roots = presented.join(issued.select("node"), "node", "left_anti").distinct()
    nodes = issued.dropDuplicates(["node"]).unionByName(orphan_roots)
    roots = hierarchy_roots(spark, nodes, "node", "parent", max_depth=1 << 30, stop_when_settled=True)
    login_family = events.where(F.col("op") == "login").select(
        F.col("new_hash").alias("root_id"), F.col("family_id").alias("_root_family")).dropDuplicates(["root_id"])
    hash_group = roots.join(login_family, "root_id", "left").select(
        F.col("node").alias("_h"), F.coalesce("_root_family", "root_id").alias("_g"))
    key = F.when(F.col("op") == "login", F.col("new_hash")).otherwise(F.col("token_hash"))
    with_key = events.withColumn("_key", key)
    joined = with_key.join(hash_group, with_key["_key"] == hash_group["_h"], "left")
    group = F.coalesce(F.col("_g"), F.when(F.col("op") == "login", F.col("family_id")), F.col("_key"),
                       F.concat(F.lit("seq:"), F.col("seq").cast("string")))
    return joined.select(*events.columns, group.alias("group"))


def replay_sessions(spark, events: DataFrame, ttl: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Fold the session log per family group in (ts, seq) order.  Output rows of
    kind 'event' (one per event with its outcome and family) and 'token' (the
    final token table)."""
    grouped = session_groups(spark, events).withColumn("user_id", F.col("user_id").cast("string")).repartition("group").sortWithinPartitions("group", "ts", "seq")
    return grouped.mapInPandas(_session_partition(ttl), SESSION_FOLD_SCHEMA)
