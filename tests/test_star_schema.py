"""Star schema integrity: unique dimension keys and facts that resolve to them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from voltlake.plans import assets
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse


def test_star_schema_keys_resolve(spark):
    src = scale_dir("sf0.01")
    wh = Warehouse.for_run(spark, "startest")
    fact = assets.star_schema(spark, src, wh)
    meters = load(spark, src, "smart_meters")
    assert fact.count() == meters.distinct().count()
    dims = {
        "dim_consumer": "consumer_id", "dim_grid_asset": "transformer_id",
        "dim_head_end": "hes_id", "dim_date": "date_key",
    }
    for dim, key in dims.items():
        table = wh.read("gold", dim)
        assert table.count() == table.select(key).distinct().count(), dim
    dates = wh.read("gold", "dim_date")
    assert fact.join(dates, "date_key", "left_anti").count() == 0
    heads = wh.read("gold", "dim_head_end")
    assert fact.join(heads, "hes_id", "left_anti").count() == 0
    assets_dim = wh.read("gold", "dim_grid_asset")
    orphan_transformers = fact.join(assets_dim, "transformer_id", "left_anti").select("transformer_id").distinct()
    known = assets.orphan_check(spark, src).where(F.col("relation") == "smart_meters.transformer_id")
    assert orphan_transformers.join(known, orphan_transformers.transformer_id == known.fk_value, "left_anti").count() == 0
