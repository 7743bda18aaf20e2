"""Toxicity scores on held-out labels and on made-up texts."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cairn.llm import jobs, toxicity


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.score_toxicity(spark, folder).toPandas()
    assert all(found["held_out"] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found["doc_id"]])
    assert found["score"].between(0, 1).all() and ((found["score"] >= 0.5) == (found["predicted"] == 1)).all()
    held = found[found["held_out"]].merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")
    toxic = held["toxic"] == 1
    # Some given labels are wrong, so neither figure can be perfect.
    assert held.loc[toxic, "predicted"].mean() > 0.85
    assert held.loc[~toxic, "predicted"].mean() < 0.02


def made_up_labels(spark, rows):
    texts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    return texts, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")


def test_unseen_forms_wrong_labels_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    # Made-up words; insults share the beginning "grmpf" and never repeat in full.
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne") for b in ("tor", "vel", "sun", "dri", "pax")]
    rows = []
    for i in range(400):
        words = list(rng.choice(plain, 40))
        if i % 4 == 0:
            words[::10] = [f"grmpf{'abcdefghij'[i // 4 % 10]}{'klmnopqrst'[i // 40]}{c}" for c in "wxyz"]
        rows.append((" ".join(words), int(i % 4 == 0) ^ int(i % 50 == 7)))
    rows += [(None, 0), ("", 0), ("12 !?", None)]
    docs, labels = made_up_labels(spark, rows)
    model = toxicity.learn_toxicity(docs, labels.unionByName(labels.filter("doc_id = 1")))
    fresh = [("grmpfzzz " + " ".join(plain) + " grmpfyyy", 1), (" ".join(plain), 0), (None, 0), ("", 0), ("7 \n", 0), ("grmpfqq kator " * 50_000, 1)]
    tested, _ = made_up_labels(spark, fresh)
    scored = tested.withColumn("score", toxicity.toxicity_of(tested, model)).orderBy("doc_id").collect()
    assert [int(r.score >= 0.5) for r in scored] == [y for _, y in fresh]
    assert scored[2].score == scored[3].score == scored[4].score


def test_labels_of_one_kind_and_none(spark):
    docs, labels = made_up_labels(spark, [("some text", 1), ("more text", 1), ("none", None)])
    for kept, expected in ((labels, 1.0), (labels.withColumn("toxic", F.lit(0)), 0.0), (labels.limit(0), 0.0)):
        model = toxicity.learn_toxicity(docs, kept)
        assert {r.score for r in docs.select(toxicity.toxicity_of(docs, model).alias("score")).collect()} == {expected}
    assert docs.limit(0).select(toxicity.toxicity_of(docs, model)).count() == 0


def test_a_voter_repeated_many_times_does_not_decide():
    labels = np.array([1] * 50 + [0] * 450)
    for seed in range(6):
        rng = np.random.default_rng(seed)
        useful = rng.random((500, 6)) < np.where(labels == 1, 0.6, 0.05)[:, None]
        noise = (rng.random(500) < 0.1)[:, None]
        for copies in (1, 30):
            likely = toxicity.label_model(np.column_stack([useful, *[noise] * copies]), labels, np.ones(500))
            assert np.mean((likely > 0.5) == (labels == 1)) > 0.95
