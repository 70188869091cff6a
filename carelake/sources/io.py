"""Readers, writers and catalog registration.

A *raw zone* is a folder holding one dataset per source table, named
``<table>.parquet`` for Parquet deliveries or ``<table>`` for CSV folders.
Writers replace their target folder, so a rerun never appends, and report the
rows they wrote through an ``Observation`` gathered during the write itself
instead of a second scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Read-side stand-in for an unquoted empty CSV field. The writer leaves NULL
# fields empty and quotes empty strings, and the reader maps this marker (which
# an unquoted empty field turns into) back to NULL, so that NULL and empty text
# both survive a round trip.
_CSV_NULL_MARKER = "\u0000<null>\u0000"

# CSV options that keep every value as written: RFC 4180 doubled quotes and no
# whitespace trimming on either side.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_table_path(raw_dir: str, name: str) -> str:
    """Location of one Parquet table in a raw zone."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def find_csv(spark: SparkSession, raw_dir: str, name: str) -> str:
    """Location of one table delivered as CSV: a folder or a single ``.csv`` file,
    named in lower or upper case. A zone that holds several of them is refused,
    since reading all would double the rows."""
    def exists(path: str) -> bool:
        try:
            spark.read.text(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    names = (name, name.upper(), f"{name}.csv", f"{name.upper()}.csv")
    found = [path for path in (f"{raw_dir.rstrip('/')}/{n}" for n in names) if exists(path)]
    if len(found) != 1:
        raise ValueError(f"{name} must be delivered once, but was found as: {', '.join(found) or 'nothing'}")
    return found[0]


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder this session may write intermediate tables to.

    It is the cluster-wide ``spark.checkpoint.dir``; when a session names none,
    a folder inside its SQL warehouse. A warehouse on a local disk only serves
    a local session: on a cluster the job stops and asks for the setting.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_carelake_work"
        master = spark.sparkContext.master
        if path.startswith(("file:", "/")) and not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source``: rerunning the job over
    the same input replaces its own earlier output and nothing else."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{workspace_dir(spark)}/carelake/{job}-{tag}"


# ---------------------------------------------------------------- readers


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def cast_by_name(df: DataFrame, types: Mapping[str, str],
                 declared_order: bool = False) -> DataFrame:
    """Casts known columns by name; text that does not parse gives NULL.
    Unknown columns pass through unchanged. With ``declared_order`` the known
    columns come first in the order of ``types``, then the others as found."""
    current = dict(df.dtypes)
    declared = {c.lower(): c for c in types}
    found = {c: declared[c.lower()] for c in current if c not in types and c.lower() in declared}
    if found:  # headers in another case take the declared names
        df = df.withColumnsRenamed(found)
        current = dict(df.dtypes)
    names = list(current)
    if declared_order:
        names = [c for c in types if c in current] + [c for c in names if c not in types]
    if not declared_order and all(current[c] == t for c, t in types.items() if c in current):
        return df
    return df.select(*[
        (F.col(f"`{c}`").try_cast(types[c]) if c in types and current[c] != types[c]
         else F.col(f"`{c}`")).alias(c)
        for c in names
    ])


def scan_csv(spark: SparkSession, path: str,
             types: Mapping[str, str] | None = None,
             multiline: bool = True, declared_order: bool = True,
             infer: bool = False) -> DataFrame:
    """Reads a headered CSV file or folder.

    Every column is read as text and bound by header name, never by position;
    listed columns are then cast to their declared type. Others stay text, or
    take the type their values suggest with ``infer`` (one more pass over the
    data). ``multiline`` allows line breaks inside quoted values, but each file
    is then read by one task; turn it off for large files without such breaks.
    Known columns come first in their declared order unless ``declared_order``
    is off.
    """
    df = (spark.read
          .option("header", "true")
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", str(multiline).lower())
          .option("nullValue", _CSV_NULL_MARKER)
          .option("inferSchema", str(infer).lower())
          # A file whose header has another order stops the read instead of
          # putting values into the wrong columns.
          .option("enforceSchema", "false")
          .csv(path))
    return cast_by_name(df, types or {}, declared_order)


def scan_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads JSON lines, with nested structs and arrays."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_raw(spark: SparkSession, raw_dir: str, name: str,
             types: Mapping[str, str] | None = None,
             fmt: str = "parquet", multiline: bool = True) -> DataFrame:
    """One raw table, known columns typed by name; ``multiline`` as in ``scan_csv``."""
    if fmt == "parquet":
        df = scan_parquet(spark, raw_table_path(raw_dir, name))
        return cast_by_name(df, types or {})
    return scan_csv(spark, find_csv(spark, raw_dir, name), types, multiline)


# ---------------------------------------------------------------- writers


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def sink_parquet(df: DataFrame, path: str) -> int:
    """Replaces the Parquet folder ``path`` with ``df``; returns rows written.

    A table registered over ``path`` shows the new rows once it is refreshed."""
    counted, obs = _counted(df, "sink_parquet")
    counted.write.mode("overwrite").parquet(path)
    # Cached plans over this folder drop their old file list.
    df.sparkSession.catalog.refreshByPath(path)
    return int(obs.get["rows"])


def land_raw(df: DataFrame, dst: str, rows_per_file: int = 500_000) -> int:
    """Writes a table as one headered CSV folder, replacing any earlier copy.

    Values keep edge whitespace, quotes and commas; NULL is written as an
    empty field and empty text as ``""``. A file holds at most ``rows_per_file``
    rows, since values with line breaks let only one task read it. Returns the
    rows landed.
    """
    counted, obs = _counted(df, "land_raw")
    (counted.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .options(**_CSV_WRITE_OPTIONS).csv(dst))
    return int(obs.get["rows"])


# ---------------------------------------------------------------- catalog


def external_table(spark: SparkSession, name: str, path: str,
                   database: str | None = None) -> str:
    """Registers the Parquet folder ``path`` under ``name`` without copying it.

    The table is external: dropping it leaves the files. It is refreshed so
    that a folder replaced by a rerun shows its new rows. Returns the
    qualified name.
    """
    qualified = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(qualified):
        if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} exists and is not an external table")
        # Dropping an external table removes only the catalog entry.
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(qualified)
    return qualified
