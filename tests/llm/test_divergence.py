"""The comparison of sources against a plain Python version that visits every term of every pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cairn.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def brute_force(rows, min_docs=10, top=10):
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        seen[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        sources = sorted(s for known, s in counts if known == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(distance(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(distance(own[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items) if part == "pair" or i < top]
    return sorted(out)


def test_more_sources_than_a_square_holds(spark):
    rng = random.Random(5)
    # Made-up texts over few terms; some sources have none, and one language keeps no term.
    rows = [(" ".join(rng.choices(["Ab", "éA", "c", "d1e", "漢字", "-"], k=rng.randint(0, 6))), "x", f"s{rng.randrange(150)}") for _ in range(600)]
    rows += [("", "x", "blank"), (None, "x", None), ("once", "y", "s1"), ("twice", "y", "s2"), ("alone", None, None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string")).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_shares_do_not_overflow():
    counts, totals = np.array([0, 5, 9 * 10**14]), np.array([9 * 10**14, 7, 10**15])
    exact = [1 + 10**9 * (int(c) + 2) // (int(t) + 2 * 1000) for c, t in zip(counts, totals)]
    assert divergence.shares(counts, totals, 1000).tolist() == exact
