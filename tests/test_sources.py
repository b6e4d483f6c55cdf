"""CSV round trips, header checks, folder landing and the layered warehouse."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from voltlake.plans.pipelines import append_batches, csv_round_trip
from voltlake.sources import csv as csv_io
from voltlake.sources.warehouse import TableMissingError, Warehouse

# Made-up consumer rows with commas, doubled quotes, padding, Unicode and nulls.
ODD_ROWS = [
    ("CN-1", " Residential ", '12 "Oak" St, Springfield, IL 62701'),
    ("CN-2", None, "  5 Main St, Zürich, ZH 80001  "),
    ("CN-2", None, "  5 Main St, Zürich, ZH 80001  "),
    ("CN-3", "", "a,b,c"),
]
SCHEMA = "consumer_id string, account_type string, address string"


def test_csv_round_trip_is_exact(spark, workdir):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    back = csv_round_trip(spark, df, f"{workdir}/c")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    again = csv_round_trip(spark, df, f"{workdir}/c", mode="append")
    assert again.count() == 2 * df.count()


def test_gzip_file_read_by_extension_with_header_check(spark, workdir):
    path = os.path.join(workdir, "smart.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write("consumer_id,account_type,address\nCN-9,Commercial,\"1 A St, B, C 12345\"\n")
    df = csv_io.read_csv_typed(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert df.collect()[0]["address"] == "1 A St, B, C 12345"
    bad = os.path.join(workdir, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("account_type,consumer_id,address\nCommercial,CN-9,x\n")
    with pytest.raises(Exception):
        csv_io.read_csv_typed(spark, bad, spark.createDataFrame([], SCHEMA).schema).collect()


def test_inference_keeps_text_and_reads_nan(spark, workdir):
    path = os.path.join(workdir, "s.csv")
    with open(path, "w") as fh:
        fh.write("id,n,x,t\nA,1,1.5,NA\nB,2,NaN,\n")
    df = csv_io.read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"id": "string", "n": "int", "x": "double", "t": "string"}
    rows = df.orderBy("id").collect()
    assert rows[0]["t"] == "NA" and rows[1]["t"] is None


def test_land_folder_skips_other_files_and_warns_when_empty(spark, workdir, caplog):
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    with open(f"{folder}/plants.csv", "w") as fh:
        fh.write("plant_id,capacity_mw\nPP-1,10.5\nPP-1,10.5\n")
    with gzip.open(f"{folder}/meters.csv.gz", "wt") as fh:
        fh.write("meter_id\nSM-1\n")
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not data\n")
    wh = Warehouse.for_run(spark, "landtest")
    got = {r["table_name"]: r["row_count"] for r in csv_io.land_csv_folder(spark, folder, wh).collect()}
    assert got == {"plants": 2, "meters": 1}
    again = {r["table_name"]: r["row_count"] for r in csv_io.land_csv_folder(spark, folder, wh).collect()}
    assert again == got
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    with caplog.at_level("WARNING"):
        assert csv_io.land_csv_folder(spark, empty, wh).count() == 0
    assert "no .csv" in caplog.text


def test_many_small_files_land_at_a_time_and_never_in_one_table(spark, workdir):
    folder = os.path.join(workdir, "many")
    os.makedirs(folder)
    for n in range(20):
        with open(f"{folder}/part_{n}.csv", "w") as fh:
            fh.write("id\n" + "1\n" * n)
    wh = Warehouse.for_run(spark, "landmany")
    got = {r["table_name"]: r["row_count"] for r in csv_io.land_csv_folder(spark, folder, wh).collect()}
    assert got == {f"part_{n}": n for n in range(20)}
    with gzip.open(f"{folder}/Part_3.csv.gz", "wt") as fh:
        fh.write("id\n1\n")
    with pytest.raises(ValueError, match="part_3"):
        csv_io.land_csv_folder(spark, folder, wh)
    assert wh.read("bronze", "part_3").count() == 3


def test_append_modes(spark):
    wh = Warehouse.for_run(spark, "appendtest")
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    with pytest.raises(TableMissingError):
        wh.write(a, "bronze", "t", mode="append")
    assert not wh.exists("bronze", "t")
    out = append_batches(wh, "t", [(a, "overwrite"), (b, "APPEND"), (b, "Append")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y"), (2, "y")]
    with pytest.raises(ValueError):
        wh.write(a, "bronze", "t", mode="merge")
    assert wh.read("bronze", "t").count() == 3


def test_overwrites_keep_the_old_rows_until_the_new_are_there(spark):
    wh = Warehouse.for_run(spark, "safetest")
    rows = lambda n: spark.range(n).selectExpr("id", "id % 2 as part")
    wh.write(rows(3), "silver", "t", partition_by=["part"])
    for n in (4, 5, 6):
        (wh.write if n % 2 else wh.replace)(rows(n), "silver", "t", partition_by=["part"], properties={"n": str(n)})
        broken = rows(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id")))
        with pytest.raises(Exception, match="stopped on purpose"):
            wh.write(broken, "silver", "t")
        assert wh.read("silver", "t").count() == n and wh.properties("silver", "t")["n"] == str(n)
    # A table may be made from itself, added to, and replaced in part.
    wh.write(wh.read("silver", "t").where("id > 1"), "silver", "t", partition_by=["part"])
    wh.write(rows(1), "silver", "t", mode="append", partition_by=["part"])
    wh.replace_partitions(rows(2).where("part = 1"), "silver", "t", ["part"])
    assert sorted(r.id for r in wh.read("silver", "t").collect()) == [0, 1, 2, 4]
    wh.write(spark.range(1).selectExpr("'x' as other"), "silver", "t")
    assert wh.read("silver", "t").columns == ["other"]
    assert len(spark.catalog.listTables(wh.database("silver"))) == 3  # the view and two copies


def test_layers_are_separate(spark):
    wh = Warehouse.for_run(spark, "layertest")
    wh.write(spark.createDataFrame([(1,)], "x int"), "bronze", "e", properties={"format-version": "2"})
    wh.write(spark.createDataFrame([(2,), (3,)], "x int"), "silver", "e")
    assert wh.read("bronze", "e").count() == 1 and wh.read("silver", "e").count() == 2
    assert wh.location("bronze") != wh.location("silver")
    assert wh.properties("bronze", "e")["format-version"] == "2"
    assert wh.read("bronze", "e").select(F.sum("x")).collect()[0][0] == 1


def test_bucketed_tables_join_without_shuffle(spark):
    import contextlib
    import io

    wh = Warehouse.for_run(spark, "buckettest")
    left = spark.range(0, 1000).selectExpr("format_string('M%04d', id) AS meter_id", "id AS v")
    right = spark.range(0, 1000).selectExpr("format_string('M%04d', id) AS meter_id", "id * 2 AS w")
    wh.write(left, "silver", "a", bucket_by=(4, ["meter_id"]))
    wh.write(right, "silver", "b", bucket_by=(4, ["meter_id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.read("silver", "a").join(wh.read("silver", "b"), "meter_id")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert joined.count() == 1000
        assert "Exchange" not in out.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_landed_file_found_by_catalogued_or_plain_name(spark, workdir):
    from voltlake.plans.pipelines import ingest_landed
    from voltlake.sources.entities import landed_file

    folder = os.path.join(workdir, "landing2")
    os.makedirs(folder)
    with gzip.open(f"{folder}/12_consumers.csv.gz", "wt") as fh:
        fh.write('consumer_id,account_type,address\nCN-1,Residential,"1 A St, B, C 12345"\n')
    with open(f"{folder}/scada_dms.csv", "w") as fh:
        fh.write("system_id,provider_id,function,control_center\nSD-0001,UP-0001,SCADA,0001-Control-SCADA\n")
    assert landed_file(spark, folder, "consumers").endswith("12_consumers.csv.gz")
    assert landed_file(spark, folder, "scada_dms").endswith("scada_dms.csv")
    with pytest.raises(FileNotFoundError):
        landed_file(spark, folder, "smart_meters")
    wh = Warehouse.for_run(spark, "landedtest")
    rows = ingest_landed(spark, folder, "scada_dms", wh).collect()
    assert rows[0]["control_center"] == "0001-Control-SCADA"


def test_pipelines_rerun_replace_their_tables(spark):
    from tests.conftest import scale_dir
    from voltlake.plans import generation, pipelines

    src = scale_dir("odd")
    wh = Warehouse.for_run(spark, "reruntest")
    first = [tuple(r) for r in pipelines.substation_silver(spark, src, wh).collect()]
    second = [tuple(r) for r in pipelines.substation_silver(spark, src, wh).collect()]
    assert sorted(first, key=str) == sorted(second, key=str)
    gold_once = generation.generation_gold(spark, src, wh).count()
    assert generation.generation_gold(spark, src, wh).count() == gold_once


def test_files_without_line_breaks_in_fields_are_shared_by_tasks(spark, workdir):
    df = spark.range(5000).selectExpr("id", "concat('a, \"', id, '\"') as text").coalesce(1)
    csv_io.write_csv(df, f"{workdir}/plain")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    read = lambda **how: csv_io.read_csv_typed(spark, f"{workdir}/plain", df.schema, **how)
    whole, shared = read(), read(line_breaks=False)
    assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
    assert sorted(shared.collect()) == sorted(whole.collect()) == sorted(df.collect())
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_breaks_in_fields_are_found(spark, workdir):
    # Made-up addresses: quotes, commas and stray quotes on one line, then fields that go on in the next line.
    found = []
    for i, text in enumerate(['a,"b"\nc""d,"e ""f"", g"\n', 'a,b\r\n"c, d",e\r\n', 'a,b\n5" pipe,"x\n6" pipe",y\n', 'a,b\n"c\n",d\n', "a,b\nc\rd,e\n"]):
        with open(f"{workdir}/{i}.csv", "w", newline="") as fh:
            fh.write(text)
        found.append(csv_io.has_line_breaks(spark, f"{workdir}/{i}.csv"))
    assert found == [False, False, True, True, True]


def test_tasks_share_a_large_file_of_a_landed_folder(spark, workdir, monkeypatch):
    tasks, write = {}, Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda self, df, layer, entity, **how: tasks.update({entity: df.rdd.getNumPartitions()}) or write(self, df, layer, entity, **how))
    # Made-up rows; only the second file has line breaks in its fields.
    for name, text in ("plain", "a, b"), ("broken", "a\nb"):
        with open(f"{workdir}/{name}.csv", "w") as fh:
            fh.write("id,text\n" + "".join(f'{i},"{text}"\n' for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    counts = csv_io.land_csv_folder(spark, workdir, Warehouse.for_run(spark, "shared")).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, counts)) == [("broken", 5000), ("plain", 5000)]
    assert tasks["broken"] == 1 < tasks["plain"]
