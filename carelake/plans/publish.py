"""Landing raw extracts, publishing cleansed tables to SQL, and describing
them.

Landing writes each raw table as a headered CSV folder that keeps every value
as written. Publishing registers the cleansed Parquet folders as external
tables, so SQL reads the files in place and a rerun that replaces a folder is
visible under the same name.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.summaries import profile_table
from carelake.operators.tables import union_all
from carelake.plans.cleansing import RUN_CLEANSING_SQL
from carelake.sources.io import external_table, land_raw

# Raw tables copied into the landing zone.
LANDED_TABLES = ("admissions", "patients", "diagnoses_icd", "labevents",
                 "d_labitems", "icustays", "facility_permits", "county_birth_rates")


def land_raw_extracts(spark: SparkSession, tables: Mapping[str, DataFrame],
                      zone_dir: str, parallel: bool = False) -> DataFrame:
    """Writes every table to ``<zone_dir>/<name>`` as headered CSV, replacing
    earlier copies; returns ``table_name, rows_landed``. With ``parallel`` the
    writes are submitted as concurrent Spark jobs, which helps only when each
    is too small to fill the cluster."""
    def land(item):
        name, df = item
        return name, land_raw(df, f"{zone_dir.rstrip('/')}/{name}")

    if parallel:
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            landed = list(pool.map(land, tables.items()))
    else:
        landed = [land(item) for item in tables.items()]
    return spark.createDataFrame(landed, "table_name string, rows_landed bigint")


def register_tables(spark: SparkSession, outputs: Mapping[str, str],
                    database: str | None = None) -> DataFrame:
    """Registers each Parquet folder under its table name and reports the
    rows SQL counts under that name: ``table_name, row_count``."""
    names = {name: external_table(spark, name, path, database)
             for name, path in outputs.items()}
    return union_all(*[
        spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {qualified}")
        for name, qualified in names.items()])


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Creates ``database`` with its own location if it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``profile_table`` of every table, in one DataFrame."""
    return union_all(*[profile_table(df, name) for name, df in tables.items()])


def rows_of(counts: Mapping[str, int], spark: SparkSession, value: str) -> DataFrame:
    """Small ``table_name, <value>`` frame from per-table counts."""
    return (spark.createDataFrame(list(counts.items()), f"table_name string, {value} bigint")
            .withColumn(value, F.col(value).cast("long")))


LAND_RAW_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_landed FROM {t}" for t in LANDED_TABLES)

REGISTER_EXTERNAL_TABLES_SQL = RUN_CLEANSING_SQL.replace("rows_written", "row_count")
