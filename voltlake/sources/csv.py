"""CSV scans and sinks, and landing a folder of CSV files as bronze tables.

All readers use ``"`` as both quote and escape character, so doubled quotes
inside quoted fields read back exactly, and keep leading and trailing white
space.  An empty field is null while a quoted empty field is empty text, the
way the writer emits them.  Typed reads bind columns by header name (``enforceSchema=False``):
a file whose header names or order differ from the schema fails the load.
Compression is recognised from the file ending (``.csv.gz``).  Quoted fields may
hold line breaks, so one task reads each file.  Where files have none, ``line_breaks=False``
lets many tasks share a plain file; :func:`has_line_breaks` finds out.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.sources.warehouse import Warehouse, normalize_mode

log = logging.getLogger(__name__)

#: How many files of a folder land at the same time.
FILES_AT_ONCE = 8

# An unquoted empty field reads as null and a quoted empty field ("") as empty
# text: the null marker is set to a character that never occurs in the data.
NULL_MARKER = "\u0000"

_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(spark: SparkSession, path: str, null_value: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV of unknown layout, inferring each column's type.

    Whole numbers become int (or bigint), decimals and ``NaN`` double, anything
    else string.  Empty fields are null; text such as ``NA`` stays text unless
    passed as ``null_value``.  Inference costs one extra pass over the files,
    so catalogued entities should use :func:`read_csv_typed`.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=line_breaks).option("inferSchema", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV (plain or gzipped) with a fixed schema, header checked by name."""
    return (
        spark.read.options(**_READ_OPTIONS, multiLine=line_breaks)
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


#: A quoted field that ends on its line, and one that is still open when all of those are gone.
_CLOSED, _OPEN = r'(^|,)"[^"]*+(?:""[^"]*+)*+"', r'(^|,)"'


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether fields of the CSV file(s) at ``path`` may hold line breaks, so that one task must read each file.

    Many tasks scan the lines.  If every quoted field ends on the line that it starts on, no
    row goes on in the next line.  Gzipped files can't be shared in any case, so they aren't scanned.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if all(f.endswith(".gz") for f in lines.inputFiles()):
        return True
    text = F.regexp_replace("value", r"\r$", "")
    broken = text.contains("\r") | text.rlike(r"^\s+$") | (text.contains('"') & F.regexp_replace(text, _CLOSED, "$1").rlike(_OPEN))
    n, returns, bad = lines.agg(F.count("*"), F.count_if(F.col("value").endswith("\r")), F.count_if(broken)).first()
    return bad > 0 or returns not in (0, n)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None, header: bool = True
) -> None:
    """Write ``df`` as a folder of CSV parts, headered unless told otherwise.

    Fields holding the delimiter, quotes or line breaks are quoted with inner
    quotes doubled; white space is never trimmed; null is an empty field while
    empty text is written as ``""``; timestamps keep their microseconds.
    ``append`` keeps earlier parts.
    """
    writer = df.write.mode(normalize_mode(mode)).options(**_WRITE_OPTIONS | {"header": str(header).lower()})
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def spread_unsplittable(df: DataFrame, path: str) -> DataFrame:
    """Rows of a gzipped file, spread over tasks before they are written.

    A gzip stream cannot be split, so one task parses each such file; a
    rebalance hint lets the Parquet write (and everything after it) run in
    parallel, with adaptive execution choosing the number of partitions from
    the data size.  Plain files are returned as they are.
    """
    return df.hint("rebalance") if path.endswith(".gz") else df


_LANDABLE = re.compile(r"^(?P<name>.+?)\.csv(\.gz)?$")


def landable_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, file path) for every ``.csv`` or ``.csv.gz`` file directly in ``folder``.

    Only file paths are listed (the ``binaryFile`` source with its content
    column pruned), so no file body is read here.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{csv,csv.gz}")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path")
    )
    found = []
    for row in listing.collect():
        base = row["path"].rstrip("/").rsplit("/", 1)[-1]
        match = _LANDABLE.match(base)
        if match:
            found.append((match.group("name"), row["path"]))
    return sorted(found)


def land_csv_folder(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    schemas: dict[str, StructType] | None = None,
) -> DataFrame:
    """Land each CSV / CSV.gz file of ``folder`` as bronze table ``<file name>``.

    A file whose name is a known entity is read with that entity's schema,
    header checked; others are read with type inference.  Many tasks share a large plain
    file, unless its fields hold line breaks.  Tables are
    overwritten, so landing again never doubles rows.  Several files land at a time,
    so small ones don't wait for each other.  Two files that would land in the same
    table are an error, and nothing lands.  Returns one row per landed table with the
    stored row count; an empty folder logs a warning and returns no rows.
    """
    schemas = schemas or {}
    files = landable_files(spark, folder)
    if not files:
        log.warning("no .csv or .csv.gz files to land in %s", folder)
    tables = Counter(name.lower() for name, _ in files)  # the catalog ignores case
    if shared := sorted(name for name, n in tables.items() if n > 1):
        raise ValueError(f"several files in {folder} would land in the same table: {', '.join(shared)}")
    warehouse.ensure_layer("bronze")

    def land(file: tuple[str, str]) -> tuple[str, int]:
        name, path = file
        schema = schemas.get(name)
        breaks = has_line_breaks(spark, path)
        df = read_csv_typed(spark, path, schema, breaks) if schema else read_csv_inferred(spark, path, line_breaks=breaks)
        warehouse.write(spread_unsplittable(df, path), "bronze", name, mode="overwrite")
        return name, warehouse.read("bronze", name).count()

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        counts = list(pool.map(inheritable_thread_target(spark)(land), files))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
