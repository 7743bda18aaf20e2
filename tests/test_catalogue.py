from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.operators import catalogue as ops
from cairn.plans import catalogue as plans
from cairn.plans import plain_sql as sql
from cairn.schemas import HUT_SCHEMA
from tests.sql_check import assert_same_rows, duck, duck_rows, spark_rows


def huts(spark, rows):
    full = [tuple(list(r) + [None] * (17 - len(r))) for r in rows]
    return spark.createDataFrame(full, HUT_SCHEMA)


# Catalogue rows made up for the test, one dirty value per row.
DIRTY = [
    ("T", "A", "n1", "Colorado"),
    ("T", "A", "n1", "Colorado"),  # an identical duplicate counts twice
    ("t", "A", "n2", "Colorado"),
    (" T", "A", "n3", "Oregon"),
    ("T", "A", "n4", "colorado"),
    ("T", "A", "n5", "New  Mexico"),
    ("T", "A", "n6", "New Mexico"),
    ("T", None, "n|7", "Oregón"),
    (None, "A", "n8", "Oregon"),
    ("T", "A", "n9", None),
    ("F", "A", "n10", "New Mexico"),
]


def test_report_counts_exact_matches(spark):
    rows = ops.catalogue_report(huts(spark, DIRTY)).orderBy("position").collect()
    assert [(r.position, r.metric, r.n) for r in rows] == [
        (1, "total", 11),
        (2, "enabled", 7),
        (3, "Washington", 0),
        (4, "Colorado", 2),
        (5, "California", 0),
        (6, "Oregon", 0),
        (7, "Wyoming", 0),
        (8, "Montana", 0),
        (9, "New Mexico", 1),
    ]


def test_report_positions_follow_list(spark):
    rows = ops.catalogue_report(huts(spark, DIRTY), ["New Mexico", "Colorado"]).orderBy("position").collect()
    assert [(r.position, r.metric, r.n) for r in rows][2:] == [(3, "New Mexico", 1), (4, "Colorado", 2)]


def test_enabled_by_state_keeps_zero_rows_and_dedupes(spark):
    out = ops.enabled_by_state(huts(spark, DIRTY), ["Colorado", "Wyoming", "Colorado", "Oregón"])
    assert sorted(map(tuple, out.collect())) == [("Colorado", 2), ("Oregón", 1), ("Wyoming", 0)]


def test_cached_subset_is_released(spark):
    enabled = ops.filter_enabled(huts(spark, DIRTY))
    with ops.cached(enabled) as kept:
        assert kept.storageLevel.useMemory
        assert kept.count() == 7
        assert kept.where(F.col("state") == "Colorado").count() == 2
    assert not enabled.storageLevel.useMemory


def test_state_messages_write_null_and_keep_pipes(spark):
    rows = ops.state_messages(huts(spark, DIRTY), "Oregón").collect()
    assert [(r.key, r.value) for r in rows] == [(None, "T|null|n|7|Oregón")]


@pytest.mark.parametrize(
    "name, job, statement",
    [
        ("hut_report_table", plans.hut_report_table, sql.HUT_REPORT_TABLE_SQL),
        ("enabled_by_state", plans.enabled_by_state, sql.ENABLED_BY_STATE_SQL),
        ("hut_enabled", plans.hut_enabled, sql.HUT_ENABLED_SQL),
    ],
)
def test_catalogue_jobs_match_sql(spark, data_dir, name, job, statement):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_dir}/{sf}"
        con = duck(folder, ["huts"])
        assert_same_rows(spark_rows(job(spark, folder)), duck_rows(con, statement))


def test_publish_table_writes_topic(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    from cairn.sources.topics import Broker, key_value_text, read_topic

    broker = Broker.parse(scratch)
    written = plans.hut_publish_table(spark, folder, broker=broker)
    on_topic = key_value_text(read_topic(spark, broker, "hut-catalog"))
    con = duck(folder, ["huts"])
    expected = duck_rows(con, sql.HUT_PUBLISH_TABLE_SQL)
    assert_same_rows(spark_rows(written), expected)
    assert_same_rows(spark_rows(on_topic), expected)


def test_state_variants_fold_and_match(spark):
    from cairn.operators.states import state_variants

    # Catalogue states made up for the test: clean, dirty and unknown values.
    states = ["Colorado", "colorado", " Montana", "NEW MEXICO", "New  Mexico", "CO", "Oregón", "Atlantis", None, "Colorado"]
    rows = {(r.state, r.rows, r.likely_state) for r in state_variants(huts(spark, [("T", "A", "n", s) for s in states])).collect()}
    assert rows == {
        ("colorado", 1, "Colorado"),
        (" Montana", 1, "Montana"),
        ("NEW MEXICO", 1, "New Mexico"),
        ("New  Mexico", 1, "New Mexico"),
        ("CO", 1, "Colorado"),
        ("Oregón", 1, "Oregon"),
        ("Atlantis", 1, None),
        (None, 1, None),
    }


def test_state_variants_on_tables(spark, data_dir):
    import unicodedata

    from cairn.operators.states import US_STATES

    names = {n for n, _ in US_STATES}
    lookup = {n.lower(): n for n, _ in US_STATES} | {c.lower(): n for n, c in US_STATES}

    def likely(v):
        if v is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFD", " ".join(v.split())) if not unicodedata.combining(c))
        return lookup.get(plain.lower())

    for sf in ("sf0.01", "odd"):
        table = plans.huts_table(spark, f"{data_dir}/{sf}")
        counts = {}
        for r in table.select("state").collect():
            counts[r.state] = counts.get(r.state, 0) + 1
        want = {(s, n, likely(s)) for s, n in counts.items() if s not in names}
        got = {(r.state, r.rows, r.likely_state) for r in plans.hut_state_variants(spark, f"{data_dir}/{sf}").collect()}
        assert got == want


def test_state_variants_match_sql(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_dir}/{sf}"
        con = duck(folder, ["huts"])
        assert_same_rows(spark_rows(plans.hut_state_variants(spark, folder)), duck_rows(con, sql.HUT_STATE_VARIANTS_SQL))


def test_enabled_profile_releases_its_cache(spark, small):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = plans.enabled_profile(spark, small).collect()
    enabled = plans.hut_enabled(spark, small).collect()
    for field in ("state", "system", "dogs", "snowmachine"):
        assert {r.value: r["count"] for r in rows if r.field == field} == Counter(r[field] for r in enabled)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
