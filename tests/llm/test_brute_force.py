"""URL verdicts and fingerprint likeness on random input, against plain Python versions."""

import random
from collections import Counter

from cairn.llm import jobs, url_filter


def judged(url, rules):
    """Host, path, and the verdict of the longest fitting rule."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fitting = [(len(h + p), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fitting)[1] if fitting else None


def test_url_rules_on_random_urls(spark):
    rng = random.Random(8)
    hosts = ["com", "example.com", "WWW.example.com", "a.b.net", "net", "notnet", "x.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/page", "/es/x?q=/fr/", "/fr/#top", "?en/", "#/es/"]
    rows = [(i, rng.choice(["http://", "https://", "", "ftp:/"]) + rng.choice(hosts) + rng.choice(paths)) for i in range(500)] + [(500, None), (501, "")]
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    found = url_filter.url_verdicts(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    verdicts = {h + p: verdict for h, p, verdict in jobs.URL_RULES}
    assert len(found) == len(rows)
    urls = dict(rows)
    for r in found:
        host, path, rule = judged(urls[r.page_id], jobs.URL_RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        if rule:
            assert r.verdict == verdicts[rule]


def jaccard(one, other):
    a, b = Counter((one or "").split()), Counter((other or "").split())
    union = sum((a | b).values())
    return sum((a & b).values()) / union if union else 1.0


def test_likeness_estimates_generalised_jaccard(spark, tmp_path):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(40)]
    texts = {}
    for i in range(200):
        shared = texts[i - 1].split() if i % 2 else []
        kept = rng.sample(shared, rng.randint(0, len(shared)))
        texts[i] = " ".join(kept + rng.choices(words, k=rng.randint(1, 60)))
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.near_next for r in jobs.fingerprint_documents(spark, str(tmp_path)).collect()}
    # The next document is the one with the next smaller id; the first follows the last.
    errors = [found[i] - jaccard(texts[i], texts[(i - 1) % len(texts)]) for i in texts]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sorted(map(abs, errors))[int(0.95 * len(errors))] < 0.2
