"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or an optional system turn followed by pairs
of a user and an assistant turn.  The edits come from a Viterbi search over
four states (what may follow).  A long conversation is cut into chunks that are
searched at once: each starts from speculative costs at its end, since the
costs behind it are not known yet.  Costs that differ only by a constant lead
to the same edits, so a chunk is run again only for costs that none of its
earlier runs matches in this sense.  The true costs and states are then followed
from chunk to chunk over one small row for each chunk and run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cairn.llm.positions import with_positions
from cairn.llm.staging import staged

CHUNK_ROWS = 16_384
WHITE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# States: nothing written yet, after a system, a user or an assistant turn.
START, SYSTEM, ASKED, ANSWERED = range(4)
# The turn that can always follow, and the state after it.
EXPECTED, FOLLOWING = "uuau", (ASKED, ASKED, ANSWERED, ASKED)
# Costs of what is left once all turns are used up: only complete pairs may end.
END = (0, 6, 3, 0)
SPECULATIVE = (0, 0, 0, 0)

# Each turn is one letter: b(lank) and d(uplicate) turns must go; others show
# their role (s, u, a or - for any other), in upper case (or _) if truncated.
FORCED = "bd"
Costs = tuple[int, int, int, int]


@lru_cache(maxsize=100_000)
def costs_before(after: Costs, turn: str) -> Costs:
    """Least cost from before a turn to the end, for each state."""
    late = TRUNCATED * (turn in "SUA_")
    costs = []
    for state in range(4):
        options = [DELETE + after[state], REROLE + late + after[FOLLOWING[state]]]
        if turn.lower() == EXPECTED[state]:
            options.append(late + after[FOLLOWING[state]])
        if turn.lower() == "s" and state == START:
            options.append(late + after[SYSTEM])
        costs.append(min(options))
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=100_000)
def levelled(after: Costs, turn: str) -> Costs:
    """``costs_before`` less a constant, so that equal continuations are equal values."""
    before = costs_before(after, turn)
    return tuple(cost - min(before) for cost in before)


@lru_cache(maxsize=100_000)
def edit(after: Costs, turn: str, state: int) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits at one turn, and the state they lead to.

    Letters: D(elete), K(eep), u or a for an inserted turn, U or A for a turn
    given that role.
    """
    before, done, late = costs_before(after, turn), "", TRUNCATED * (turn in "SUA_")
    while True:
        following = FOLLOWING[state]
        if before[state] == DELETE + after[state]:
            return done + "D", state
        if before[state] == INSERT + before[following]:
            done, state = done + EXPECTED[state], following
        elif turn.lower() == "s" and state == START and before[state] == late + after[SYSTEM]:
            return done + "K", SYSTEM
        elif turn.lower() == EXPECTED[state] and before[state] == late + after[following]:
            return done + "K", following
        else:
            return done + EXPECTED[state].upper(), following


def boundary_costs(turns: str, starts: list[Costs]) -> list[Costs]:
    """Levelled costs before a chunk for several costs behind it; equal runs merge."""
    reached, groups = list(dict.fromkeys(starts)), {start: [start] for start in starts}
    for turn in reversed(turns):
        if turn not in FORCED:
            merged: dict[Costs, list[Costs]] = {}
            for now in reached:
                merged.setdefault(levelled(now, turn), []).extend(groups[now])
            reached, groups = list(merged), merged
    found = {start: now for now in reached for start in groups[now]}
    return [found[start] for start in starts]


def trace(turns: str, after: Costs, state: int, last: bool) -> tuple[list[str], int]:
    """Edits of each turn of a chunk, after the turn's own letter, and the final state."""
    behind = []
    for turn in reversed(turns):
        behind.append(after)
        after = after if turn in FORCED else levelled(after, turn)
    edits = []
    for turn, costs in zip(turns, reversed(behind)):
        done, state = ("D", state) if turn in FORCED else edit(costs, turn, state)
        edits.append(turn + done)
    if last and state in (SYSTEM, ASKED):
        edits.append(" ua" if state == SYSTEM else " a")
    return edits, state


def written(costs: Costs) -> str:
    return ",".join(map(str, costs))


def read(costs: str) -> Costs:
    return tuple(map(int, costs.split(",")))


def follow(links: DataFrame, start: str) -> DataFrame:
    """Which value holds before each ``step`` of a ``key``, beginning with ``start``.

    ``links`` says what each possible ``value`` becomes (``then``) by a step.
    """

    def walk(frame: pd.DataFrame) -> pd.DataFrame:
        table, value, rows = {(s, v): t for s, v, t in zip(frame["step"], frame["value"], frame["then"])}, start, []
        for step in sorted(set(frame["step"])):
            rows.append((frame["key"].iloc[0], step, value))
            value = table[step, value]
        return pd.DataFrame(rows, columns=["key", "step", "value"])

    return links.groupBy("key").applyInPandas(walk, "key string, step long, value string")


def chunk_links(chunks: DataFrame, starts: list[Costs]) -> DataFrame:
    """Run chunks from each of the costs in ``starts`` behind them."""
    values = [written(s) for s in starts]

    @F.pandas_udf("array<string>")
    def run(turns: pd.Series) -> pd.Series:
        return turns.map(lambda chunk: [written(c) for c in boundary_costs(chunk, starts)])

    pairs = F.arrays_zip(F.array(*map(F.lit, values)).alias("value"), run("turns").alias("then"))
    return chunks.select("key", (-F.col("chunk")).alias("step"), F.inline(pairs).alias("value", "then"))


def costs_behind(chunks: DataFrame) -> DataFrame:
    """The true levelled costs behind each chunk of the long conversations."""
    inner, tried = chunks.filter("not last"), []
    links = staged(chunk_links(chunks.filter("last"), [END]), "chunk-costs")
    fresh = [SPECULATIVE]
    while fresh:
        links = staged(links.unionByName(chunk_links(inner, fresh)), "chunk-costs")
        tried += fresh
        # At most a few dozen values exist, however many chunks there are.
        fresh = sorted({read(r["then"]) for r in links.select("then").distinct().collect()} - set(tried))
    return follow(links, written(END)).select("key", (-F.col("step")).alias("chunk"), F.col("value").alias("after"))


@F.pandas_udf(StructType().add("edits", ArrayType(StringType())).add("state", StringType()))
def traced(turns: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = [trace(t, read(a), int(s), end) for t, a, s, end in zip(turns, after, state, last)]
    return pd.DataFrame({"edits": [edits for edits, _ in rows], "state": [str(end) for _, end in rows]})


def cheapest_edits(chunks: DataFrame) -> DataFrame:
    """``key``, ``chunk`` and ``edits`` of chunks given as letters (``turns``)."""
    whole = chunks.filter("last and chunk = 0").select("key", "chunk", traced("turns", F.lit(written(END)), F.lit("0"), F.lit(True))["edits"].alias("edits"))
    long = chunks.filter("not last or chunk > 0")
    if long.isEmpty():
        return whole
    states = F.explode(F.array(*[F.lit(str(s)) for s in range(4)])).alias("value")
    started = long.join(costs_behind(long), ["key", "chunk"]).select("*", states)
    found = started.select("key", F.col("chunk").alias("step"), "value", traced("turns", "after", "value", "last").alias("found"))
    runs = staged(found.select("key", "step", "value", F.col("found.state").alias("then"), "found.edits"), "chunk-edits")
    true = follow(runs.drop("edits"), str(START))
    return whole.unionByName(runs.join(true, ["key", "step", "value"]).select("key", F.col("step").alias("chunk"), "edits"))


def letters(text: Column, role: Column, repeated: Column) -> Column:
    """The letter of each turn."""
    visible = F.rtrim(text, F.lit(WHITE))
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    return (
        F.when(visible == "", "b")
        .when(repeated, "d")
        .when(F.substring(visible, -1, 1).isin(".", "!", "?"), known)
        .otherwise(F.translate(known, "sua-", "SUA_"))
    )


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Every edit that repairs the conversations, and the repaired turns.

    Turns are taken in the order of ``turn`` (missing ones first), then role and
    text.  Blank turns, and those whose role and text occurred before in the
    conversation, are deleted (cost 4).  Others are kept (0), given the role
    user or assistant (3) or deleted (4), and empty user or assistant turns are
    inserted (3).  A turn that is kept but does not end in ``.``, ``!`` or ``?``
    costs 3 more.  Among the cheapest edits those whose initials sort first win.

    Returns, in the order of ``position`` and ``part``: ``conversation``,
    ``turn``, ``old_role``, ``fault`` (blank, duplicate, truncated or null),
    ``edit`` (Keep, Rerole, Delete or Insert), ``cost``, and the repaired
    turn's ``role`` and ``text`` (null if deleted).  Missing roles and texts
    count as empty; a missing conversation id is the same as an empty one.
    """
    key = F.coalesce(F.col(f"`{conversation}`").cast("string"), F.lit("")).alias("key")
    content = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    numbered = with_positions(turns.select(key, F.col(f"`{turn}`").alias("turn"), *content), "key", ["turn", "role", "text"])

    # A turn is a repetition unless it is the first of its kind; joined by position, no repeated text gathers in one task.
    first = numbered.groupBy("key", "role", F.md5("text")).agg(F.min("position").alias("position")).select("key", "position", F.lit(False).alias("repeated"))
    repeated = F.coalesce("repeated", F.lit(True))
    shown = numbered.select("key", "position", letters(F.col("text"), F.col("role"), F.lit(False)).alias("letter"))
    judged = shown.join(first, ["key", "position"], "left").withColumn("letter", F.when((F.col("letter") != "b") & repeated, "d").otherwise(F.col("letter")))
    ordered = F.array_sort(F.collect_list(F.struct("position", "letter")))
    chunks = judged.groupBy("key", F.floor(F.col("position") / chunk_rows).alias("chunk")).agg(F.array_join(ordered["letter"], "").alias("turns"))
    last = F.col("chunk") == F.max("chunk").over(Window.partitionBy("key"))
    edits = cheapest_edits(staged(chunks.withColumn("last", last), "conversation-chunks"))

    placed = edits.select("key", "chunk", F.posexplode("edits").alias("at", "edits"))
    located = placed.select("key", (F.col("chunk") * chunk_rows + F.col("at")).alias("position"), "edits")
    rows = located.join(numbered, ["key", "position"], "left")
    letter, own = F.substring("edits", 1, 1), F.expr("substring(edits, 2)")
    single = rows.select("*", letter.alias("letter"), F.posexplode(F.split(own, "")).alias("part", "done"))
    done, inserted = F.col("done"), F.col("done").isin("u", "a")
    given = F.when(F.lower("done") == "u", "user").when(F.lower("done") == "a", "assistant")
    late = F.col("letter").isin("S", "U", "A", "_")
    fault = F.when(F.col("letter") == "b", "blank").when(F.col("letter") == "d", "duplicate").when(late, "truncated")
    price = F.when(inserted, INSERT).when(done == "D", DELETE).otherwise(F.when(done == "K", 0).otherwise(REROLE) + F.when(late, TRUNCATED).otherwise(0))
    return single.select(
        F.nullif("key", F.lit("")).cast(turns.schema[conversation].dataType).alias("conversation"),
        "position",
        "part",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("role")).alias("old_role"),
        F.when(~inserted, fault).alias("fault"),
        F.when(inserted, "Insert").when(done == "D", "Delete").when(done == "K", "Keep").otherwise("Rerole").alias("edit"),
        price.cast("long").alias("cost"),
        F.when(done == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(inserted, "").when(done != "D", F.col("text")).alias("text"),
    )


AUDIT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Audit:
    """Sums up the edits of one conversation, given in order."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.last_role = conversation, [], None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "distinct"), 0)
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, turn, old_role, fault, edit, cost, role, text) -> None:
        self.audit.append(edit[0])
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if old_role is not None:
            if self.last_role is not None and self.last_role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.last_role = old_role
        if turn is not None and (not self.turns or turn != self.turns[-1]):
            self.turns = [*self.turns[:1], turn]
            self.counts["distinct"] += 1
        if role is not None:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        *named, distinct = self.counts.values()
        gaps = self.turns[-1] - self.turns[0] + 1 - distinct if self.turns else 0
        return self.conversation, gaps, *named, "".join(self.audit), self.digest.hexdigest()


def audit_conversations(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``.

    Holds the number of missing turns (``gaps``), of each fault and of
    ``illegal`` neighbours (other than system-user, user-assistant and
    assistant-user), the ``cost``, the initials of all edits (``audit``) and the
    SHA-256 of the repaired ``role:text`` lines.  That digest needs a
    conversation's turns in one place and in order; they pass through a task one
    by one, and none are held.
    """
    columns = ["turn", "old_role", "fault", "edit", "cost", "role", "text"]
    result = edits.select("conversation").schema

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        current, rows = None, []
        for batch in batches:
            schema = schema or batch.schema.field("conversation").type
            for conversation, *values in zip(*[batch.column(c).to_pylist() for c in ["conversation", *columns]]):
                if current is None or current.conversation != conversation:
                    if current:
                        rows.append(current.row())
                    current = Audit(conversation)
                current.add(*values)
            if rows:
                yield as_batch(rows, schema)
                rows = []
        if current:
            yield as_batch([current.row()], schema)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["conversation", *[part.split()[0] for part in AUDIT_SCHEMA.split(", ")]]
    ordered = edits.repartition("conversation").sortWithinPartitions("conversation", "position", "part")
    kind = result[0].dataType.simpleString()
    return ordered.select("conversation", *columns).mapInArrow(sum_up, f"conversation {kind}, {AUDIT_SCHEMA}")
