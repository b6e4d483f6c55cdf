"""Streaming jobs over small made-up reading files: restarts never lose or repeat rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from voltlake.sources.csv import write_csv
from voltlake.sources.schemas import METER_READINGS
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse


def _readings(spark):
    # Made-up meter readings: repeats, a late row, a tamper flag and nulls.
    t = dt.datetime
    rows = [
        ("MTR-1", "SUB-1", "A", "X", dt.date(2024, 1, 1), 10.0, 1.0, 0.9, 1.0, "TOU-PRIME", 20.0, 0, t(2024, 1, 2, 5)),
        ("MTR-1", "SUB-1", "A", "X", dt.date(2024, 1, 1), 10.0, 1.0, 0.9, 1.0, "TOU-PRIME", 20.0, 0, t(2024, 1, 2, 5)),
        ("MTR-2", "SUB-1", "A", "X", dt.date(2024, 1, 1), 5.0, None, None, 0.5, None, None, 1, t(2024, 1, 3, 1)),
        ("MTR-3", "SUB-2", "A", "Y", dt.date(2024, 1, 1), 7.0, 1.0, 0.95, 0.4, "RES-STANDARD", 10.0, 0, t(2024, 1, 20)),
        ("MTR-1", "SUB-1", "A", "X", dt.date(2024, 2, 1), 11.0, 1.0, 0.9, 1.0, "TOU-PRIME", 19.0, 0, t(2024, 2, 2)),
        ("MTR-2", "SUB-1", "A", "X", dt.date(2024, 2, 1), 4.0, 1.0, 0.88, 0.5, "tou-prime ", 18.0, 1, t(2024, 2, 3)),
        ("MTR-2", "SUB-1", "A", "X", dt.date(2024, 2, 1), 4.0, 1.0, 0.88, 0.5, "tou-prime ", 18.0, 1, t(2024, 2, 3)),
    ]
    return spark.createDataFrame(rows, METER_READINGS)


def _two_waves(spark, workdir, df, run):
    folder = os.path.join(workdir, "arriving")
    wh = Warehouse.for_run(spark, "streamtest")
    first = F.col("received_at") < F.lit("2024-01-25").cast("timestamp_ntz")
    for wave in (df.where(first), df.where(~first)):
        write_csv(wave, folder, mode="append")
        run(folder, wh)
    return wh


def test_line_breaks_in_fields_are_kept(spark, workdir):
    from voltlake.plans.pipelines import csv_round_trip

    # Made-up addresses with line breaks, quotes and commas.
    rows = spark.createDataFrame([("1", 'a\nb, "c"'), ("2", "d\r\ne"), ("3", "f")], "consumer_id string, address string")
    back = csv_round_trip(spark, rows, os.path.join(workdir, "breaks"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
