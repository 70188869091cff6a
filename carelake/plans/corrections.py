"""Audit trail of corrections: which values a later delivery of a record changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.tables import next_within_key
from carelake.sources.schemas import NATURAL_KEYS, RAW_TYPES

# Tables whose records have a key, so that a later delivery can correct them.
CORRECTED_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd")
# Delivery ids that one task orders at a time for a record delivered very often.
DELIVERIES_PER_TASK = 1_000_000


def value_text(value: Column, dtype: T.DataType) -> Column:
    """A value as text; floating point as its shortest plain decimal (2, 0.0001)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # 340 places reach the smallest double; the zeros behind its digits go again.
        return F.when(value.isNotNull(), F.regexp_replace(F.format_string("%.340f", value), r"\.?0+$", ""))
    return value.cast("string")


def corrections(df: DataFrame, keys: Sequence[str], delivery_id: str = "row_id") -> DataFrame:
    """One row per value that differs between two successive versions of a record.

    The rows of a key, in order of ``delivery_id``, are its versions. NULLs are
    equal to each other, and so are NaNs, so exact copies of a row change nothing.
    Rows with a NULL in the key are left out.
    """
    values = [f for f in df.schema.fields if f.name not in (delivery_id, *keys)]
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    versions = df.where(known).select(
        F.struct(*keys).alias("key"), F.col(delivery_id).alias("row_id"),
        F.struct(*[F.col(f"`{f.name}`").alias(f"v{i}") for i, f in enumerate(values)]).alias("version"))
    pairs = next_within_key(versions, "key", ["row_id"], ["row_id", "version"],
                            F.floor(F.col("row_id") / DELIVERIES_PER_TASK)).where("next_row_id IS NOT NULL")
    changed = []
    for i, f in enumerate(values):
        old, new = F.col(f"version.v{i}"), F.col(f"next_version.v{i}")
        changed.append(F.when(~old.eqNullSafe(new), F.struct(
            F.lit(f.name).alias("column_name"), value_text(old, f.dataType).alias("old_value"),
            value_text(new, f.dataType).alias("new_value"))))
    return (pairs.select(F.col("next_row_id").alias("row_id"), F.col("row_id").alias("previous_row_id"),
                         F.explode(F.array_compact(F.array(*changed))).alias("change"))
            .select("row_id", "previous_row_id", "change.*"))


def delivery_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``corrections`` of every table, with its name in ``table_name``."""
    return reduce(DataFrame.union, [
        corrections(df, NATURAL_KEYS[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()])


# ---------------------------------------------------- SQL restatement


def _changes_sql(table: str) -> str:
    """Compares each version with the one before it, column by column."""
    keys = NATURAL_KEYS[table]
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    columns = [c for c in RAW_TYPES[table] if c not in ("row_id", *keys)]
    before = ", ".join(f"lag({c}) OVER versions AS old_{c}" for c in ("row_id", *columns))

    def text(c: str) -> str:
        return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')" if c.endswith("los") else f"CAST({c} AS VARCHAR)"

    per_column = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, row_id, old_row_id AS previous_row_id, '{c}' AS column_name, "
        f"{text(f'old_{c}')} AS old_value, {text(c)} AS new_value FROM compared "
        f"WHERE old_row_id IS NOT NULL AND {c} IS DISTINCT FROM old_{c}" for c in columns)
    return f"""
SELECT * FROM (WITH compared AS (
  SELECT *, {before} FROM (SELECT DISTINCT * FROM {table} WHERE {known})
  WINDOW versions AS (PARTITION BY {', '.join(keys)} ORDER BY row_id)) {per_column})"""


DELIVERY_CHANGES_SQL = " UNION ALL ".join(map(_changes_sql, CORRECTED_TABLES))
