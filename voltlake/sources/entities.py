"""Declarative entity specs: what each utility entity is and how it lands.

One loader serves every entity: the spec names the catalogued schema, the
primary key, the file names the entity may land under, and the gap-filling
rules its silver table uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from voltlake.sources import schemas
from voltlake.sources.csv import landable_files


@dataclass(frozen=True)
class Entity:
    name: str
    schema: StructType
    key: str | None
    files: tuple[str, ...]
    strategy: Mapping[str, object] = field(default_factory=dict)


# Landed file names per entity, as catalogued (numbered exports first), then
# the plain entity name; the gzipped names are the two large exports.
ENTITIES: dict[str, Entity] = {
    "power_plants": Entity("power_plants", schemas.POWER_PLANTS, "plant_id", ("02_power_plants",)),
    "scada_dms": Entity("scada_dms", schemas.SCADA_DMS, "system_id", ("05_scada_dms",)),
    "substations": Entity(
        "substations", schemas.SUBSTATIONS, "substation_id", ("06_substations",),
        {"voltage": "mean", "current_capacity": "median", "temperature": "mean",
         "operator_status": "unknown", "errorCode": 0},
    ),
    "power_transformers": Entity(
        "power_transformers", schemas.POWER_TRANSFORMERS, "transformer_id", ("07_power_transformers",)
    ),
    "distribution_networks": Entity(
        "distribution_networks", schemas.DISTRIBUTION_NETWORKS, "network_id", ("08_distribution_networks",)
    ),
    "distribution_transformers": Entity(
        "distribution_transformers", schemas.DISTRIBUTION_TRANSFORMERS, "transformer_id",
        ("09_distribution_transformers",),
    ),
    "ami_head_ends": Entity("ami_head_ends", schemas.AMI_HEAD_ENDS, "hes_id", ("11_ami_head_ends",)),
    "consumers": Entity("consumers", schemas.CONSUMERS, "consumer_id", ("12_consumers",)),
    "smart_meters": Entity("smart_meters", schemas.SMART_METERS, "meter_id", ("13_smart_meters",)),
    "grid_readings": Entity("grid_readings", schemas.GRID_READINGS, None, ()),
    "meter_readings": Entity(
        "meter_readings", schemas.METER_READINGS, None, (),
        {"temperature_c": "mean", "power_factor": "median", "tariff_rate_code": "unknown"},
    ),
    "generation_yearly": Entity("generation_yearly", schemas.GENERATION_YEARLY, None, ()),
}


def landed_file(spark: SparkSession, landing_dir: str, entity: str) -> str:
    """The landed ``.csv`` / ``.csv.gz`` file of ``entity`` in ``landing_dir``.

    Catalogued names are tried first, then the entity's own name; a missing
    file raises ``FileNotFoundError``.
    """
    spec = ENTITIES[entity]
    found = dict(landable_files(spark, landing_dir))
    for base in (*spec.files, spec.name):
        if base in found:
            return found[base]
    raise FileNotFoundError(f"no landed file for {entity} in {landing_dir}")
