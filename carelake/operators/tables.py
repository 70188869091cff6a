"""Table operators: filters, projections, the lookup join, keyed
deduplication, ordering and set operations.

Each is a plain ``DataFrame -> DataFrame`` function meant to be chained with
``DataFrame.transform``. None of them triggers a Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import is_missing


# ---------------------------------------------------------------- filters


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drops rows in which every column is NULL."""
    return df.dropna(how="all")


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with NULL, or NaN for floating point, in any listed column.

    Written as plain ``IS NOT NULL`` predicates so that they reach the Parquet
    scan as pushed filters. A non-empty list also removes every all-NULL row.
    """
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c, c in floating)
    return df.filter(cond)


def filter_ordered(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keeps rows with ``end >= start``; NULL on either side drops the row."""
    return df.filter(F.col(end) >= F.col(start))


def filter_ordered_or_open(df: DataFrame, start: str, end: str) -> DataFrame:
    """As ``filter_ordered``, but a NULL ``end`` is kept."""
    return df.filter(F.col(end).isNull() | (F.col(end) >= F.col(start)))


def filter_range(df: DataFrame, col: str | Column, lo, hi,
                 closed: str = "both") -> DataFrame:
    """Keeps values between ``lo`` and ``hi``; ``closed`` is one of ``both``,
    ``left``, ``right`` or ``neither``. NULL drops the row."""
    c = F.col(col) if isinstance(col, str) else col
    lower = c >= lo if closed in ("both", "left") else c > lo
    upper = c <= hi if closed in ("both", "right") else c < hi
    return df.filter(lower & upper)


def numeric_code_pattern(values: Sequence[int]) -> str:
    """Regex for text that a lenient string-to-number comparison finds equal
    to one of ``values``: edge spaces, an optional plus sign, leading zeros and
    a fractional part of zeros or digits after a dot."""
    alternatives = "|".join(str(v) for v in values)
    return rf"^ *[+]?0*({alternatives})([.][0-9]*)? *$"


def filter_numeric_code(df: DataFrame, col: str, values: Sequence[int]) -> DataFrame:
    """Keeps rows whose text code reads as one of the listed integers."""
    return df.filter(F.col(col).rlike(numeric_code_pattern(values)))


# ------------------------------------------------------------ projections


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    return df.select(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Adds or replaces columns from ``Column`` objects or SQL text."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v
                           for k, v in exprs.items()})


def add_constants(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Adds literal columns, each given as ``(value, spark_type)``; a ``None``
    value gives a typed NULL placeholder."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (v, t) in values.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def flatten_fields(df: DataFrame, mapping: Mapping[str, str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Lifts nested fields to top-level columns: ``{"new": "struct.field"}``."""
    return df.select(*keep, *[F.col(path).alias(name) for name, path in mapping.items()])


# ------------------------------------------------------------------ joins


def lookup_join(fact: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Left outer equi-join adding dimension columns to every fact row.

    Unmatched rows get NULLs and a key listed twice in the dimension gives two
    rows; the key column comes first. Spark broadcasts a dimension whose bytes
    stay under its threshold and shuffles a larger one, where adaptive execution
    splits skewed fact keys.
    """
    return fact.join(dim.select(on, *cols), on=on, how="left")


# ---------------------------------------------------------- deduplication


def keep_first_by_key(df: DataFrame, keys: Sequence[str],
                      order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order_by``. NULL keys compare equal.
    Give a total order (or order only among identical rows) so that a retried
    task picks the same row.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a partial
    per-partition group limit before the shuffle, so a hot key sends at most
    one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def next_within_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                    bucket: Column) -> DataFrame:
    """Adds ``next_<c>`` for every ``c`` in ``cols``: its value on the next row
    of the same ``key`` in ``order`` (ascending, non-NULL columns), or NULL
    for the last row.

    ``bucket`` must not decrease along ``order`` (for example the date of the
    first order column). Rows are windowed per key *and bucket*, so a key
    holding a large share of all rows is spread over many tasks; the last row
    of a bucket takes the first row of the key's next non-empty bucket, found
    over the two edge rows of each bucket. Both parts read the same columns, so
    ``df`` is shuffled once.
    """
    b, first, last = "__bucket", "__first", "__last"
    within = Window.partitionBy(key, b).orderBy(*order)
    across = Window.partitionBy(key).orderBy(*order)
    rows = df.withColumn(b, bucket).withColumns(
        {f"next_{c}": F.lead(c).over(within) for c in cols}
        | {first: F.row_number().over(within) == 1,
           last: F.lead(F.lit(True)).over(within).isNull()})
    ends = (rows.filter(F.col(first) | F.col(last))
            .withColumns({f"next_{c}": F.lead(c).over(across) for c in cols})
            .filter(last))
    return rows.filter(~F.col(last)).union(ends).drop(b, first, last)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are identical.

    Uses the same partial group limit as ``keep_first_by_key``; Spark's
    ``dropDuplicates`` on a subset of columns keeps a first value per column
    and plans as a sort aggregate, several times slower.
    """
    return keep_first_by_key(df, keys, [F.col(k) for k in keys])


# --------------------------------------------------------------- ordering


def sort_desc(df: DataFrame, by: str, ties: Sequence[Column] = ()) -> DataFrame:
    return df.orderBy(F.col(by).desc(), *ties)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in a total order; planned as a top-k without a full
    sort."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, order_by: Sequence[Column] = ()) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` for a repeatable
    result."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


# ---------------------------------------------------- set ops, partitions


def union_by_name(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=allow_missing)
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


def replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    """Every row ``copies`` times, from a single scan of ``df``."""
    copy = "__copy"
    return (df.withColumn(copy, F.explode(F.sequence(F.lit(1), F.lit(copies))))
              .drop(copy))


def repartition_rows(df: DataFrame, n: int) -> DataFrame:
    """The same rows spread round-robin over exactly ``n`` partitions, even
    when a few key values dominate."""
    return df.repartition(n)
