"""Profiles without an SQL statement of their result, against brute-force pandas results; clusters
against a random split."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from voltlake.plans import generation, profiling
from voltlake.sources.schemas import LANDED_TABLES


def _pandas(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pandas()


def _missing(series: pd.Series) -> int:
    if series.dtype.kind == "f":
        return int(series.isna().sum())
    return int(series.isnull().sum())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_column_and_null_profiles(spark, scale):
    src = scale_dir(scale)
    cols = {(r["table_name"], r["column_name"]): r for r in profiling.column_profile(spark, src).collect()}
    nulls = {(r["table_name"], r["column_name"]): r for r in profiling.null_profile(spark, src).collect()}
    expected_keys = set()
    for table in LANDED_TABLES:
        pdf = _pandas(src, table)
        for pos, name in enumerate(pdf.columns, start=1):
            key = (table, name)
            expected_keys.add(key)
            miss = _missing(pdf[name])
            assert cols[key]["position"] == pos
            assert cols[key]["non_null_count"] == len(pdf) - miss
            assert nulls[key]["missing_count"] == miss
            assert nulls[key]["missing_pct"] == pytest.approx(100.0 * miss / len(pdf))
    assert set(cols) == expected_keys == set(nulls)


def test_profile_generation_matches_pandas(spark):
    src = scale_dir("odd")
    pdf = _pandas(src, "generation_yearly")
    got = {r["column_name"]: r for r in generation.profile_generation(spark, src, show=False).collect()}
    for pos, name in enumerate(pdf.columns, start=1):
        miss = _missing(pdf[name])
        assert got[name]["position"] == pos and got[name]["missing_count"] == miss
    report = generation.generation_report(spark.read.parquet(f"{src}/generation_yearly.parquet"))
    assert report["duplicates"].collect()[0]["surplus_copies"] == int(pdf.duplicated().sum())
    assert report["duplicate_rows"].count() == int(pdf.duplicated(keep=False).sum())
    counts = pdf["electricity_source"].value_counts()
    got_counts = {r["value"]: r["count"] for r in report["sources"].collect()}
    assert got_counts == {k: int(v) for k, v in counts.items()}


def test_null_profile_counts_repeats(spark):
    df = spark.createDataFrame([(None,), (None,), (1.0,)], "x double")
    from voltlake.operators.profile import column_stats

    row = column_stats(df).collect()[0]
    assert row["missing_count"] == 2 and row["missing_pct"] == pytest.approx(200 / 3)
    assert df.select(F.count("*")).collect()[0][0] == 3
