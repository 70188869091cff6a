"""Data-quality reports over the raw extracts: row counts, NULL profiles,
orphaned ids and re-delivered copies.

Each report unions one small aggregate per table into a single DataFrame, so
all tables are scanned in one Spark job. Ids are pre-aggregated per value
before any join, so a patient or lab item holding a large share of rows
reaches the join as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.summaries import null_profile_long
from carelake.operators.tables import union_all
from carelake.plans.cleansing import CLEANSED_ICUSTAYS_SQL, LAB_ROWS_KEPT_SQL, parse_timestamp_sql
from carelake.sources.schemas import NATURAL_KEYS, RAW_TABLES, TOP_LEVEL_COLUMNS

# Child table, id column, parent table, parent column.
INTEGRITY_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("admissions", "subject_id", "patients", "subject_id"),
    ("icustays", "subject_id", "patients", "subject_id"),
    ("diagnoses_icd", "subject_id", "patients", "subject_id"),
    ("labevents", "subject_id", "patients", "subject_id"),
    ("icustays", "hadm_id", "admissions", "hadm_id"),
    ("diagnoses_icd", "hadm_id", "admissions", "hadm_id"),
    ("labevents", "hadm_id", "admissions", "hadm_id"),
    ("labevents", "itemid", "d_labitems", "itemid"),
)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every table, repeats and all-NULL rows included."""
    return union_all(*[df.agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), "rows")
                       for name, df in tables.items()])


def null_profile_all_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every top-level column of every table, in long form."""
    return union_all(*[null_profile_long(df, name) for name, df in tables.items()])


def referential_integrity_report(tables: Mapping[str, DataFrame],
                                 checks: Sequence[tuple[str, str, str, str]] = INTEGRITY_CHECKS
                                 ) -> DataFrame:
    """Per child table and id column: all rows, rows with a NULL id and rows
    whose id is missing from the parent column.

    Each child table is scanned once for all of its id columns and reduced to
    one row per (column, id) value; parents are reduced to their distinct ids.
    The two meet in one equi-join, which adaptive execution may turn into a
    broadcast once it sees the reduced sizes.
    """
    children: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent, pcol in checks:
        children.setdefault(child, []).append((col, f"{parent}.{pcol}"))
    child_ids = union_all(*[
        tables[child]
        .select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(ref).alias("ref"),
                     F.col(col).cast("long").alias("id"))
            for col, ref in cols])).alias("c"))
        .groupBy(F.lit(child).alias("child_table"), "c.column_name", "c.ref", "c.id")
        .agg(F.count(F.lit(1)).alias("n"))
        for child, cols in children.items()])
    parent_refs = sorted({(parent, pcol) for _, _, parent, pcol in checks})
    parent_ids = union_all(*[
        tables[parent].select(F.lit(f"{parent}.{pcol}").alias("ref"),
                              F.col(pcol).cast("long").alias("id"))
        .filter(F.col("id").isNotNull())
        for parent, pcol in parent_refs]).distinct().withColumn("known", F.lit(True))
    joined = child_ids.join(parent_ids, ["ref", "id"], "left")
    # One row of zeros per check, so that an empty table is reported too.
    zeros = child_ids.sparkSession.createDataFrame(
        [(child, col, 0, 0, 0) for child, col, _, _ in checks],
        "child_table string, column_name string, rows long, null_ids long, orphan_rows long")
    missing, known = F.col("id").isNull(), F.col("known").isNotNull()
    counted = joined.select(
        "child_table", "column_name", F.col("n").alias("rows"),
        F.when(missing, F.col("n")).otherwise(0).alias("null_ids"),
        F.when(~missing & ~known, F.col("n")).otherwise(0).alias("orphan_rows"))
    return (counted.unionByName(zeros).groupBy("child_table", "column_name")
            .agg(*[F.sum(c).alias(c) for c in ("rows", "null_ids", "orphan_rows")]))


def duplicate_rows(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, exact copies and keys held by two or more distinct
    rows (keys with a NULL part are not counted) for one table.

    Rows are told apart by their key and two unrelated hashes, together 96 bits,
    so that whole rows need not be shuffled: among ten billion different rows,
    the odds that any two are taken for copies are below one in a billion.
    """
    columns = {c: F.col(f"`{c}`") for c in df.columns}
    # Both hashes skip NULLs, so each value is followed by whether it is one. NULLs
    # inside arrays and structs can't be marked like that; these columns stay whole.
    cells = [cell for value in columns.values() for cell in (value, value.isNull())]
    nested = [columns[c] for c, kind in df.dtypes if "<" in kind and c not in key]
    versions = (df.groupBy(*key, *nested, F.xxhash64(*cells).alias("long_hash"), F.hash(*cells).alias("short_hash"))
                .agg(F.count(F.lit(1)).alias("n")))
    if key:
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        per_key = (versions.groupBy(*key)
                   .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("n"))
                   .withColumn("conflict", complete & (F.col("versions") > 1)))
    else:
        per_key = versions.select(F.lit(1).cast("long").alias("versions"), "n",
                                  F.lit(False).alias("conflict"))
    none = F.lit(0).cast("long")
    return (per_key.agg(F.coalesce(F.sum("n"), none).alias("rows"),
                        F.coalesce(F.sum("versions"), none).alias("distinct_rows"),
                        F.count_if("conflict").alias("conflicting_keys"))
            .select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("copies"),
                    "conflicting_keys"))


def duplicate_row_report(tables: Mapping[str, DataFrame],
                         keys: Mapping[str, Sequence[str]]) -> DataFrame:
    return union_all(*[duplicate_rows(tables[t], t, keys[t]) for t in keys])


_RI_SQL_PART = """
SELECT '{child}' AS child_table, '{col}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE c.{col} IS NULL) AS null_ids,
       count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN
         (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows
FROM {child} c
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    _RI_SQL_PART.format(child=c, col=col, parent=p, pcol=pc)
    for c, col, p, pc in INTEGRITY_CHECKS)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)

NULL_PROFILE_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS rows FROM {t}"
    for t in RAW_TABLES for c in TOP_LEVEL_COLUMNS[t])


def _duplicates_sql(table: str, key: tuple[str, ...]) -> str:
    if key:
        complete = " AND ".join(f"{k} IS NOT NULL" for k in key)
        conflicts = (f"(SELECT count(*) FROM (SELECT {', '.join(key)} FROM "
                     f"(SELECT DISTINCT * FROM {table}) WHERE {complete} "
                     f"GROUP BY {', '.join(key)} HAVING count(*) > 1))")
    else:
        conflicts = "0"
    return (f"SELECT '{table}' AS table_name, r AS rows, d AS distinct_rows, r - d AS copies, "
            f"CAST({conflicts} AS BIGINT) AS conflicting_keys FROM "
            f"(SELECT (SELECT count(*) FROM {table}) AS r, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS d)")


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(t, k) for t, k in NATURAL_KEYS.items())


# ------------------------------------------------------- timing checks

# Tasks that share the lab rows of one admission.
LAB_SALTS = 8


def lab_charttime_outside_admission(lab_rows: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per test: kept lab rows with a parsed time, how many fall before their
    admission's admit time or after its discharge time, and how many name an
    admission that is not delivered.

    ``admissions`` is the current state per ``hadm_id`` with ``admittime`` and
    ``dischtime`` parsed to timestamps. The lab rows of one admission are dealt
    over ``LAB_SALTS`` tasks and meet a copy of their admission in each, so an
    admission holding a large share of the rows does not own a task. The two
    sides are merged in order: with the copies, admissions are soon too many to
    be sent to every task, and their size before copying doesn't show it.
    """
    labs = (lab_rows.filter(F.col("charttime").isNotNull())
            .select("itemid", "hadm_id", "charttime",
                    F.pmod(F.xxhash64("itemid", "charttime"), F.lit(LAB_SALTS)).cast("int").alias("salt")))
    windows = admissions.select("hadm_id", F.col("admittime").alias("admit_at"),
                                F.col("dischtime").alias("disch_at"), F.lit(True).alias("known"),
                                F.explode(F.sequence(F.lit(0), F.lit(LAB_SALTS - 1))).alias("salt"))
    joined = labs.join(windows.hint("merge"), ["hadm_id", "salt"], "left")
    return (joined.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("charttime") < F.col("admit_at")).alias("before_admission"),
                 F.count_if(F.col("charttime") > F.col("disch_at")).alias("after_discharge"),
                 F.count_if(F.col("known").isNull()).alias("without_admission")))


def icu_los_disagreement(icustays: DataFrame, tolerance_days: float = 0.1) -> DataFrame:
    """Cleansed ICU stays whose recorded ``los`` differs from the length in
    days computed from ``intime`` and ``outtime`` by more than the tolerance."""
    computed = F.timestamp_diff("SECOND", F.col("intime"), F.col("outtime")) / F.lit(86400.0)
    return (icustays.select("subject_id", "icustay_id", "los", computed.alias("computed_los"))
            .withColumn("difference", F.col("los") - F.col("computed_los"))
            .filter(F.abs(F.col("difference")) > tolerance_days))


def _timing_sql() -> tuple[str, str]:
    latest = f"""
      SELECT hadm_id, {parse_timestamp_sql('admittime')} AS admit_at,
             {parse_timestamp_sql('dischtime')} AS disch_at FROM (
        SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY row_id DESC) AS rn
        FROM admissions WHERE hadm_id IS NOT NULL) WHERE rn = 1"""
    labs = f"""
      SELECT l.itemid, count(*) AS n_rows,
             count(*) FILTER (WHERE l.charttime < a.admit_at) AS before_admission,
             count(*) FILTER (WHERE l.charttime > a.disch_at) AS after_discharge,
             count(*) FILTER (WHERE a.hadm_id IS NULL) AS without_admission
      FROM ({LAB_ROWS_KEPT_SQL}) l LEFT JOIN ({latest}) a ON l.hadm_id = a.hadm_id
      WHERE l.charttime IS NOT NULL GROUP BY l.itemid"""
    icu = f"""
      SELECT subject_id, icustay_id, los, computed_los, los - computed_los AS difference FROM (
        SELECT subject_id, icustay_id, los,
               CAST(date_diff('second', intime, outtime) AS DOUBLE) / 86400.0 AS computed_los
        FROM ({CLEANSED_ICUSTAYS_SQL})) WHERE abs(los - computed_los) > 0.1"""
    return labs, icu


LAB_CHARTTIME_OUTSIDE_ADMISSION_SQL, ICU_LOS_DISAGREEMENT_SQL = _timing_sql()
