"""Find credentials by known patterns and by formats learnt from labelled ones."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import sample_rows, staged

# Kind, pattern, and the shortest accepted credential.  The credential is the
# second group of an assignment, else the whole match.
KINDS = [
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}"), 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 16),
]
# The characters and least length of an assigned credential; a full stop at the end is the sentence's.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")
PART = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
# How often plain writing goes on with the same kind of character: small or capital letters, digits, or marks.
SAME_KIND = 0.9
# Letters of words are as hard to guess as a choice among so many equally frequent ones.
WORD_LETTERS = 18
# Character classes that formats are learnt over; any other character is its own class.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
CLASS_OF = {char: (i, len(chars)) for i, chars in enumerate(CLASSES) for char in chars}
# Plain runs of as many characters outnumber credentials by about this factor.
PLAIN_ODDS = 30
SAMPLE_CREDENTIALS = 5_000
MERGE_CONFIDENCE = 0.05


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Pattern matches as (kind, start, end, credential), in order of start, then kind."""
    found = []
    for rank, (kind, pattern, shortest) in enumerate(KINDS):
        for match in pattern.finditer(text):
            value = match.group(match.lastindex or 0)
            if len(value) >= shortest:
                found.append((match.start(), rank, kind, match.end(), value))
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


class Format:
    """A probabilistic automaton over character classes, learnt from examples.

    The examples form a prefix tree with counts.  Its states are visited from
    the root; each is merged with an earlier state whose ending and branching
    frequencies, and those of all states behind it, differ by no more than
    chance allows (Hoeffding bound), or else kept.
    """

    def __init__(self, examples: list[str], confidence: float = MERGE_CONFIDENCE):
        self.slack = math.sqrt(0.5 * math.log(2 / confidence))
        self.next: list[dict] = [{}]
        self.seen = [0]
        self.ends = [0]
        self.taken: list[dict] = [defaultdict(int)]
        for example in examples:
            self._add(example)
        used = Counter(CLASS_OF.get(char, (char, 1))[0] for example in examples for char in example)
        self.usual = {symbol: count / used.total() for symbol, count in used.items()}
        self._merge_states()
        # All but the least likely 1% of the examples reach this score.
        scores = sorted(self.score(example) for example in examples)
        self.lowest = scores[len(scores) // 100] if scores else math.inf

    def _add(self, example: str) -> None:
        state = 0
        for char in example:
            symbol = CLASS_OF.get(char, (char, 1))[0]
            self.seen[state] += 1
            self.taken[state][symbol] += 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.seen.append(0)
                self.ends.append(0)
                self.taken.append(defaultdict(int))
            state = self.next[state][symbol]
        self.seen[state] += 1
        self.ends[state] += 1

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if self._differ(self.taken[a].get(symbol, 0), n, self.taken[b].get(symbol, 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, kept: int, merged: int) -> None:
        """Add a tree state's counts, and those of its branches, to a kept state."""
        pairs = [(kept, merged)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, count in self.taken[b].items():
                self.taken[a][symbol] += count
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            known = set(kept)
            fresh = [(state, symbol) for state in kept for symbol, to in self.next[state].items() if to not in known]
            if not fresh:
                break
            state, symbol = max(fresh, key=lambda edge: (self.seen[self.next[edge[0]][edge[1]]], -self.next[edge[0]][edge[1]]))
            branch = self.next[state][symbol]
            match = next((old for old in kept if self._compatible(old, branch)), None)
            if match is None:
                kept.append(branch)
            else:
                self.next[state][symbol] = match
                self._fold(match, branch)

    def score(self, value: str) -> float:
        """Mean log-likelihood of a character; minus infinity if no example holds one of the characters.

        A step that few examples or none took from a state falls back on how
        often the format uses the character at all, so keys of other lengths
        than the examples' are recognised.
        """
        state, total = 0, 0.0
        for char in value:
            symbol, size = CLASS_OF.get(char, (char, 1))
            if symbol not in self.usual:
                return -math.inf
            chance = self.usual[symbol]
            if state is not None and self.taken[state]:
                # The more kinds of steps a state has shown for its count, the likelier is a new one.
                kinds = len(self.taken[state])
                chance = (self.taken[state].get(symbol, 0) + kinds * chance) / (self.seen[state] - self.ends[state] + kinds)
            total += math.log(chance / size)
            state = None if state is None else self.next[state].get(symbol)
        return total / len(value)


def plain_score(value: str) -> float:
    """Mean log-likelihood of a character in plain writing: words and numbers, perhaps joined by marks."""
    total, last = 0.0, None
    for char in value:
        kind, size = ("a", WORD_LETTERS) if char.islower() else ("A", WORD_LETTERS) if char.isupper() else ("0", 10) if char.isdigit() else ("-", 7)
        total += math.log((SAME_KIND if kind == last or last is None else (1 - SAME_KIND) / 3) / size)
        last = kind
    return total / len(value)


def learn_formats(docs: DataFrame, text: str = "text", credentials: int = SAMPLE_CREDENTIALS) -> list[Format]:
    """One format per kind of credential, learnt from those the patterns label.

    All documents are searched, so a rare kind is learnt too.  Of each kind, at
    most ``credentials`` different ones, picked by a hash, become examples; the
    automata are a classifier, and this bounds their size.
    """

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = {(kind, value) for t in frame["text"] for kind, _, _, value in known_spans(t or "")}
            yield pd.DataFrame(sorted(rows), columns=["kind", "value"])

    found = docs.select(F.col(text).alias("text")).mapInPandas(label, "kind string, value string").distinct()
    labelled = staged(found.withColumn("id", F.xxhash64("kind", "value")), "credentials")
    examples = defaultdict(list)
    for row in sample_rows(labelled, "id", credentials, within="kind").collect():
        examples[row["kind"]].append(row["value"])
    return [Format(sorted(examples[kind])) for kind, _, _ in KINDS if examples[kind]]


def scan(text: str | None, formats: list[Format]) -> list[tuple[str, int, int]]:
    """All credentials of a text as (kind, start, end) in code points, by start.

    Pattern matches come first in doubt: a candidate that overlaps one is part
    of it.  Other runs of 12 or more credential characters are reported as
    ``format`` if a learnt format fits them and makes them so much likelier than
    plain writing does that this outweighs how rare credentials are.  Where a
    run with dots does not fit, its parts are tried.
    """

    def fits(value: str) -> bool:
        needed = plain_score(value) + math.log(PLAIN_ODDS) / len(value)
        return any(fit.lowest <= (score := fit.score(value)) and score > needed for fit in formats)

    known = [(kind, start, end) for kind, start, end, _ in known_spans(text or "")]
    more = []
    for match in CANDIDATE.finditer(text or ""):
        parts = [match] if fits(match.group()) else PART.finditer(text, match.start(), match.end()) if "." in match.group() else []
        for part in parts:
            if not any(start < part.end() and part.start() < end for _, start, end in known) and (part is match or fits(part.group())):
                more.append(("format", part.start(), part.end()))
    return sorted([*known, *more], key=lambda span: span[1]) if more else known


def secret_spans(docs: DataFrame, text: str = "text", credentials: int = SAMPLE_CREDENTIALS) -> Column:
    """A column expression over ``docs``: its text's secrets, as an array of (kind, start, end).

    Null and empty texts have none.  Positions count code points and the end is
    exclusive.  Whole texts are scanned, of any length.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text, credentials))

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scan(t, formats.value)] for t in texts], dtype=object)

    return find(F.col(text))


def without_secrets(docs: DataFrame, text: str = "text", credentials: int = SAMPLE_CREDENTIALS) -> Column:
    """A column expression over ``docs``: its text with ``[secret]`` in place of each secret.

    Overlapping secrets share one mark.  Texts without secrets, null and empty
    ones included, are unchanged.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text, credentials))

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return pd.Series([t and cover(t, scan(t, formats.value)) for t in texts], dtype=object)

    return hide(F.col(text))


def cover(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
