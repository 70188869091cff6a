"""Extracts that arrive as CSV without declared types.

Every column's kind is found from all of its values, so one odd value at the end
of a file counts as much as one at its start, and neither the order of rows nor
that of columns matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import parse_timestamp
from carelake.sources.io import find_csv, scan_csv

INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"(?i)^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?)\z"


def column_kinds(df: DataFrame) -> DataFrame:
    """One row per column of a table read as text: column_name, kind, rows and
    filled, the rows whose value is neither NULL nor empty. All columns are
    judged in one pass.

    ``integer``: all filled values are whole numbers without a decimal point;
    ``number``: all are numbers, NaN and infinities included; ``time``: all are
    ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` and exist in the calendar;
    ``text``: anything else, or no filled value. Blanks around a value make it
    text. ``wide`` counts whole numbers that 64 bits don't hold.
    """
    def judged(name: str) -> Column:
        value = F.col(f"`{name}`")
        whole = value.rlike(INTEGER)
        return F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(value != "").alias("filled"), F.count_if(whole).alias("integers"),
            F.count_if(value.rlike(NUMBER)).alias("numbers"),
            F.count_if(parse_timestamp(value).isNotNull()).alias("times"),
            F.count_if(whole & value.try_cast("bigint").isNull()).alias("wide"))

    kind = F.when(F.col("filled") == 0, "text")
    for name, matching in (("integer", "integers"), ("number", "numbers"), ("time", "times")):
        kind = kind.when(F.col(matching) == F.col("filled"), name)
    return (df.agg(F.array(*map(judged, df.columns)).alias("columns")).select(F.inline("columns"))
            .select("column_name", kind.otherwise("text").alias("kind"), "rows", "filled", "wide"))


def read_source_table(spark: SparkSession, folder: str, table: str, multiline: bool = True) -> DataFrame:
    """A table's CSV file as text, with column names in lower case; ``multiline``
    as in :func:`carelake.sources.io.scan_csv`."""
    df = scan_csv(spark, find_csv(spark, folder, table), multiline=multiline)
    return df.toDF(*[c.lower() for c in df.columns])


def load_source_table(spark: SparkSession, folder: str, table: str, multiline: bool = True) -> DataFrame:
    """A table's CSV file with every column in the type that all its values fit:
    bigint (or decimal, if 64 bits don't hold them), double, timestamp or text."""
    df = read_source_table(spark, folder, table, multiline)

    def typed(name: str, kind: str, wide: int) -> Column:
        value = F.col(f"`{name}`")
        if kind == "time":
            value = parse_timestamp(value)
        elif kind != "text":
            value = value.try_cast("double" if kind == "number" else "decimal(38,0)" if wide else "bigint")
        return value.alias(name)

    return df.select(*[typed(r.column_name, r.kind, r.wide) for r in column_kinds(df).collect()])


def source_report(spark: SparkSession, folder: str, tables: Sequence[str], multiline: bool = True) -> DataFrame:
    """What was inferred for every column of the ``tables`` in a folder."""
    return reduce(DataFrame.unionByName, [
        column_kinds(read_source_table(spark, folder, table, multiline))
        .select(F.lit(table).alias("table_name"), "column_name", "kind", "rows", "filled") for table in tables])
