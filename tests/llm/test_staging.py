from pyspark.sql import functions as F

from cairn.llm.staging import sample_rows


def test_sample_has_its_size_in_every_group(spark):
    rows = spark.range(5000).withColumn("kind", F.when(F.col("id") < 40, "rare").otherwise("common"))
    assert {r.kind: r["count"] for r in sample_rows(rows, "id", 100, "kind").groupBy("kind").count().collect()} == {"rare": 40, "common": 100}
    picked = sample_rows(rows, "id", 100)
    assert picked.count() == 100 and picked.columns == rows.columns
    assert {r.id for r in picked.collect()} == {r.id for r in sample_rows(rows.repartition(7), "id", 100).collect()}
    assert sample_rows(rows.limit(0), "id", 100).isEmpty()
