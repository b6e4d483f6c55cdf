"""Layered table storage: bronze, silver and gold databases per namespace.

A table lives at ``<layer>_<namespace>.<entity>`` in the session catalog, and
each (layer, namespace) database has its own location
``<root>/<layer>/<namespace>``, so the same entity in two layers never
shares files.  Writes are ``saveAsTable`` in overwrite or append mode;
append resolves columns by name and only targets an existing table.

Overwriting an existing table never touches its rows until the new ones are all
written.  From then on the table is a view of one of two tables, and each replacement
writes the other one and switches the view in one step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.session import run_dir, run_token

LAYERS = ("bronze", "silver", "gold")
WRITE_MODES = ("overwrite", "append")
_VIEW_TEXT = "SELECT * FROM "
#: Table property that names the stream which writes the table.
STREAM = "voltlake.stream"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class TableMissingError(LookupError):
    """Raised when appending to a table that does not exist."""


def normalize_mode(mode: str) -> str:
    """Lower-case a write mode; anything but overwrite or append is a ValueError."""
    m = str(mode).strip().lower()
    if m not in WRITE_MODES:
        raise ValueError(f"unsupported write mode {mode!r}; use overwrite or append")
    return m


class Warehouse:
    """A root location plus a namespace, holding one database per layer."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str,
        table_format: str = "parquet",
    ) -> None:
        if not _IDENT.match(namespace):
            raise ValueError(f"namespace must be an identifier, got {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.table_format = table_format

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A fresh warehouse for one job run, under the session's shared folder."""
        return cls(spark, run_dir(spark, job), f"{job}_{run_token()}")

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{layer}_{self.namespace}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}/{self.namespace}"

    def table_name(self, layer: str, entity: str) -> str:
        return f"`{self.database(layer)}`.`{entity}`"

    def ensure_layer(self, layer: str) -> str:
        """Create the layer's database if absent; returns its name."""
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.location(layer)}'")
        return db

    def exists(self, layer: str, entity: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{entity}")

    def write(
        self,
        df: DataFrame,
        layer: str,
        entity: str,
        mode: str = "overwrite",
        properties: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        bucket_by: tuple[int, list[str]] | None = None,
        gathered: bool = False,
    ) -> str:
        """Store ``df`` as ``layer``/``entity``; returns the qualified table name.

        ``overwrite`` creates the table or replaces its rows and schema, see :meth:`replace`.
        ``append`` adds rows, matched to the table's columns by name, and
        fails if the table does not exist rather than creating it.
        ``partition_by`` lays files out by column values (for partition
        pruning); ``bucket_by=(n, columns)`` hashes rows into ``n`` sorted
        buckets, so later joins and aggregations on those columns between
        tables bucketed the same way need no shuffle.
        ``gathered`` says that few tasks hold rows of each partition already, so that
        an append needs no shuffle to write few files.
        """
        m = normalize_mode(mode)
        self.ensure_layer(layer)
        name, exists = self.table_name(layer, entity), self.exists(layer, entity)
        if m == "append" and not exists:
            raise TableMissingError(f"cannot append: table {name} does not exist")
        if exists and m == "overwrite":
            return self.replace(df, layer, entity, properties, partition_by, bucket_by)
        self._refuse_stream_table(layer, entity, exists)
        self._save(df, self._rows_table(layer, entity) if exists else name, m, properties, partition_by, bucket_by, gathered)
        return name

    def _refuse_stream_table(self, layer: str, entity: str, exists: bool) -> None:
        if exists and (stream := self.properties(layer, entity).get(STREAM)):
            # Readers of such a table see only what the stream's own log lists.
            raise ValueError(f"{self.table_name(layer, entity)} is written by stream {stream}; deliver the rows as files to its folder")

    def _view_of(self, layer: str, entity: str) -> str | None:
        """The table that ``entity`` is a view of; None if it is a table itself."""
        told = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, entity)}").where("col_name = 'View Text'").first()
        return told.data_type.removeprefix(_VIEW_TEXT) if told else None

    def _rows_table(self, layer: str, entity: str) -> str:
        """The table that holds the rows of ``entity``."""
        return self._view_of(layer, entity) or self.table_name(layer, entity)

    def _save(
        self, df: DataFrame, name: str, mode: str, properties: dict[str, str] | None = None,
        partition_by: list[str] | None = None, bucket_by: tuple[int, list[str]] | None = None, gathered: bool = False,
    ) -> None:
        if partition_by and not gathered:  # few files for each partition, and large partitions still over several tasks
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        writer = df.write.format(self.table_format).mode(mode)
        if partition_by:
            # Kept with the table, so that later overwrites touch only partitions they have rows for.
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
        if bucket_by:
            buckets, columns = bucket_by
            writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
        writer.saveAsTable(name)
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")

    def replace(
        self, df: DataFrame, layer: str, entity: str, properties: dict[str, str] | None = None,
        partition_by: list[str] | None = None, bucket_by: tuple[int, list[str]] | None = None,
    ) -> str:
        """Replace rows and schema of ``entity`` in one step, or create it.

        The rows are written to a table of their own, and ``entity`` is a view that is switched to it
        when all are there.  If writing fails, the error is passed on and readers keep the old
        rows.  Those stay until the next replacement, for queries that still read them; there
        are never more than two copies.  A plain table becomes such a view when it is first replaced.
        """
        self.ensure_layer(layer)
        view, exists = self.table_name(layer, entity), self.exists(layer, entity)
        self._refuse_stream_table(layer, entity, exists)
        current = self._view_of(layer, entity) if exists else None
        first, second = (self.table_name(layer, f"{entity}__{x}") for x in "ab")
        rows = second if current == first else first
        self._save(df, rows, "overwrite", properties, partition_by, bucket_by)
        if exists and not current:
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(f"{'ALTER' if current else 'CREATE'} VIEW {view} AS {_VIEW_TEXT}{rows}")
        return view

    def replace_partitions(self, df: DataFrame, layer: str, entity: str, partition_by: list[str]) -> str:
        """Replace the partitions that ``df`` has rows for, and leave all others alone."""
        if not self.exists(layer, entity):
            return self.write(df, layer, entity, partition_by=partition_by)
        name = self._rows_table(layer, entity)
        columns = self.read(layer, entity).columns
        rows = df.select(*columns).hint("rebalance", *[F.col(c) for c in partition_by])
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(name)
        return name

    @contextmanager
    def staged(self, df: DataFrame, layer: str = "silver") -> Iterator[DataFrame]:
        """``df`` computed once and stored in a table that is dropped in the end."""
        self.ensure_layer(layer)
        name = self.table_name(layer, f"staged_{run_token()}")
        df.write.format(self.table_format).saveAsTable(name)
        try:
            yield self.spark.read.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def read(self, layer: str, entity: str) -> DataFrame:
        return self.spark.read.table(self.table_name(layer, entity))

    def properties(self, layer: str, entity: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self._rows_table(layer, entity)}").collect()
        return {r["key"]: r["value"] for r in rows}
