"""Repaired conversations against a search over all edits."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from cairn.llm.conversations import END, audit_conversations, boundary_costs, repair_conversations

WHITE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role or "", text or "")


def brute_force(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) by trying every edit."""
    rows = [(turn, role or "", text or "") for turn, role, text in sorted(rows, key=order)]
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.rstrip(WHITE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def may_follow(done, role):
        return role == "s" and done == "" or role == "u" and done in ("", "s", "a") or role == "a" and done == "u"

    @lru_cache(None)
    def best(i, done, inserts):
        options = []
        if i == len(rows):
            if done in ("", "a"):
                options.append((0, "", ()))
        else:
            late = 3 * (faults[i] == "truncated")
            cost, audit, out = best(i + 1, done, 0)
            options.append((cost + 4, "D" + audit, out))
            if faults[i] not in ("blank", "duplicate"):
                moves = [(late, "K", rows[i][1][:1], rows[i][1]), (3 + late, "R", "u", "user"), (3 + late, "R", "a", "assistant")]
                for price, letter, initial, role in moves:
                    if may_follow(done, initial):
                        cost, audit, out = best(i + 1, initial, 0)
                        options.append((cost + price, letter + audit, (f"{role}:{rows[i][2]}", *out)))
        if inserts < 3:
            for initial, role in (("u", "user"), ("a", "assistant")):
                if may_follow(done, initial):
                    cost, audit, out = best(i, initial, inserts + 1)
                    options.append((cost + 3, "I" + audit, (f"{role}:", *out)))
        return min(options, default=(10**9, "", ()))

    cost, audit, out = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    """Made-up conversations of random turns, with repeated, empty, cut and unordered ones."""
    rng = random.Random(3)
    texts = ["Yes.", "No!\n", "Why? ", "and so", "", " \t", None, "x.", "y.", "z?", "Ünd…"]
    roles = ["user", "assistant", "system", "tool", "", None]
    return {
        conversation: [
            (rng.choice([None, *range(12)]), rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
            for _ in range(rng.randint(1, 14))
        ]
        for conversation in range(250)
    }


@pytest.mark.parametrize("chunk_rows", [16_384, 3])
def test_cheapest_edits(spark, made_up, chunk_rows):
    rows = [(conversation, *turn) for conversation, turns in made_up.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conversation: tuple(r)[1:] for r in audit_conversations(repair_conversations(table, chunk_rows=chunk_rows)).collect()}
    assert found == {conversation: brute_force(turns) for conversation, turns in made_up.items()}


def test_long_conversation_in_few_passes(spark):
    # Users only: costs at a chunk's end never level out, and still every chunk is settled.
    rows = [(7, i, "user", f"made-up question {i}?") for i in range(801)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA), chunk_rows=10)
    [found] = audit_conversations(edits).collect()
    assert (found.cost, found.audit) == (3 * 401, "KI" + "KR" * 400)
    repaired = defaultdict(list)
    for r in edits.filter("role is not null").orderBy("position", "part").collect():
        repaired[r.conversation].append(r.role)
    assert repaired[7] == ["user", "assistant"] * (len(repaired[7]) // 2)


def test_runs_from_several_costs_merge():
    starts = [END, (0, 0, 0, 0), (5, 4, 0, 7)]
    turns = "suauaSUAuu-a"
    assert boundary_costs(turns, starts) == [boundary_costs(turns, [s])[0] for s in starts]


def test_missing_ids_clashing_columns_and_empty_tables(spark):
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), (1, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for name in ("position", "key", "part", "letter"):
        table = table.selectExpr("*", f"'x' AS {name}")
    found = {r.conversation: (r.cost, r.audit) for r in audit_conversations(repair_conversations(table)).collect()}
    assert found == {None: (0, "KK"), 1: (4, "D")}
    assert audit_conversations(repair_conversations(table.limit(0))).count() == 0
