"""The medallion refresh stores the same gold rows as the standalone jobs."""

from __future__ import annotations

from tests.conftest import same_rows, scale_dir
from voltlake.plans import assets, refresh, telemetry
from voltlake.sources.warehouse import Warehouse


def _same(a, b) -> bool:
    """Equal as multisets, sums compared with a relative tolerance (their order differs)."""
    cols = a.columns
    return same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*cols).collect()])


def test_gold_from_silver_equals_standalone_jobs(spark):
    src = scale_dir("odd")
    wh = Warehouse.for_run(spark, "refreshtest")
    summary = {(r["layer"], r["table_name"]): r["row_count"] for r in refresh.medallion_refresh(spark, src, wh).collect()}
    assert summary[("silver", "meter_readings")] < summary[("bronze", "meter_readings")]
    assert _same(wh.read("gold", "daily_substation_load"), telemetry.daily_substation_load(spark, src))
    assert _same(wh.read("gold", "meter_cycle_features"), telemetry.meter_cycle_features(spark, src))
    assert _same(wh.read("gold", "monthly_meter_consumption"), telemetry.monthly_meter_consumption(spark, src))
    lineage = assets.meter_lineage(spark, src, Warehouse.for_run(spark, "refreshlineage"))
    assert _same(wh.read("gold", "meter_lineage"), lineage)
