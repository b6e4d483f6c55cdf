"""Dense numbering and parent assignment against brute-force results."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from voltlake.operators import relate


def test_dense_index_matches_row_number(spark):
    rows = [(i % 7 if i % 11 else None, float(i % 5) if i % 13 else float("nan"), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b double, c string").repartition(9)
    got = relate.dense_index(df, ["a", "b", "c"], "seq", 1)
    brute = df.withColumn("seq", F.row_number().over(Window.orderBy(
        F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first())).cast("bigint"))
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_dense_index_same_under_other_partitioning(spark):
    base = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"))
    a = relate.dense_index(base.repartition(2), ["k"], "i", 0)
    b = relate.dense_index(base.repartition(13), ["k"], "i", 0)
    assert a.exceptAll(b).count() == 0
    assert a.agg(F.min("i"), F.max("i")).collect()[0] == (0, 2999)


def test_assign_foreign_key_has_no_orphans(spark):
    children = spark.range(0, 5000).select(F.format_string("C%05d", "id").alias("child"))
    parents = spark.createDataFrame([(f"P{i}",) for i in range(40)] + [("P1",), (None,)], "pid string")
    out = relate.assign_foreign_key(children, "child", parents, "pid", "parent", "t")
    assert out.count() == 5000
    assert out.join(parents, out.parent == parents.pid, "left_anti").count() == 0
    top = out.groupBy("parent").count().agg(F.max("count")).collect()[0][0]
    assert top < 5000 / 40 + 5 * (5000 / 40) ** 0.5 + 5


def test_sample_with_replacement_exact_size(spark):
    pop = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "s string, n int")
    out = relate.sample_with_replacement(pop, 3000, ["s", "n"], "t")
    assert out.count() == 3000
    assert out.select("j").distinct().count() == 3000
    share_a = out.where("s = 'a'").count() / 3000
    assert abs(share_a - 2 / 3) < 4 * ((2 / 3) * (1 / 3) / 3000) ** 0.5


def test_expand_variants_in_order(spark):
    df = spark.createDataFrame([("p1",), ("p2",)], "p string")
    out = relate.expand_variants(df, ["SCADA", "DMS"], "f").orderBy("p", "_pos").collect()
    assert [(r["p"], r["f"]) for r in out] == [("p1", "SCADA"), ("p1", "DMS"), ("p2", "SCADA"), ("p2", "DMS")]


def test_dense_index_splits_a_hot_group_of_copies(spark):
    hot = spark.range(0, 30000).select(F.lit("HOT").alias("k"))
    rest = spark.range(0, 60000).select(F.format_string("K%06d", "id").alias("k"))
    # Keep the range partitions as planned (small test data would be coalesced).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = relate.dense_index(hot.unionByName(rest).repartition(6), ["k"], "i", 0)
        assert out.agg(F.min("i"), F.max("i"), F.countDistinct("i")).collect()[0] == (0, 89999, 90000)
        hot_parts = out.where("k = 'HOT'").select(F.spark_partition_id()).distinct().count()
        assert hot_parts > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
