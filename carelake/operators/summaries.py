"""Aggregating operators: group counts, means, rates, NULL profiles, table
profiles and token counts.

All of them are hash aggregations with a partial (map-side) step, so a hot
group is reduced to one row per input partition before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import WHITESPACE_CLASS, rounded_ratio


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str | Column], col: str,
            name: str | None = None) -> DataFrame:
    """Mean of ``col`` per group, ignoring NULLs."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or f"avg_{col}"))


def rate_by(df: DataFrame, keys: Sequence[str | Column], condition: Column,
            total: str = "total", hits: str = "hits", pct: str = "pct",
            digits: int = 2) -> DataFrame:
    """Rows, rows meeting ``condition`` and their percentage (rounded half
    up) per group. Keys may be expressions."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(total), F.count_if(condition).alias(hits))
              .withColumn(pct, rounded_ratio(F.col(hits) * 100, F.col(total), digits)))


def repeated_keys(df: DataFrame, keys: Sequence[str], min_count: int = 2,
                  name: str = "count") -> DataFrame:
    """Groups holding at least ``min_count`` rows, with their row count."""
    return count_by(df, keys, name).filter(F.col(name) >= min_count)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, per column, the number of NULL values (NaN is not
    NULL)."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def null_profile_long(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count of every top-level column in long form:
    ``table_name, column_name, null_count, rows``. One scan of ``df``."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}")
                    for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"__n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    return (wide.select(F.col("__rows").alias("rows"), F.inline(pairs))
                .select(F.lit(table_name).alias("table_name"), "column_name",
                        "null_count", "rows"))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Every column's name, 1-based position and Spark SQL type, with the
    table's row count and the column's NULL count. One scan of ``df``."""
    schema = [(i + 1, f.name, f.dataType.simpleString())
              for i, f in enumerate(df.schema.fields)]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f"`{name}`").isNull()).alias(f"__n{pos}")
                    for pos, name, _ in schema])
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"),
                                 F.lit(pos).alias("position"),
                                 F.lit(dtype).alias("data_type"),
                                 F.col(f"__n{pos}").alias("null_count"))
                        for pos, name, dtype in schema])
    return (wide.select(F.col("__rows").alias("row_count"), F.inline(entries))
                .select(F.lit(table_name).alias("table_name"), "column_name",
                        F.col("position").cast("int").alias("position"),
                        "data_type", "row_count", "null_count"))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every token, tokens being maximal runs of characters
    other than ASCII whitespace. Case-sensitive; NULL text has no tokens."""
    tokens = F.split(F.col(col), f"[{WHITESPACE_CLASS}]+")
    return (df.select(F.explode(tokens).alias("word"))
              .filter(F.length("word") > 0)
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


# DuckDB restatement of ``word_count`` over the ``documents`` table.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM documents
) WHERE word <> '' GROUP BY word
"""
