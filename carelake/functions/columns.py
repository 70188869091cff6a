"""Column expressions used by the cleansing jobs and reports.

Every function takes and returns a ``Column`` built only from Spark's built-in
functions, so the expressions stay inside whole-stage code generation and
behave the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = " \\t\\n\\x0B\\f\\r"

# A timestamp written as yyyy-MM-dd HH:mm:ss, or a bare yyyy-MM-dd date.
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: ColumnOrName) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` to a zone-free timestamp.

    Anything else, including impossible dates such as ``2013-02-31``, gives NULL
    instead of an error.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TIME_TEXT), c.try_cast("timestamp_ntz"))


def parse_date(c: ColumnOrName) -> Column:
    """Calendar date of a ``parse_timestamp`` text; other text gives NULL."""
    return parse_timestamp(c).cast("date")


def parse_leading_date(c: ColumnOrName) -> Column:
    """Date written in the leading ``yyyy-MM-dd`` of a text, NULL if none."""
    c = _col(c)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), head.try_cast("date"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def year_of(c: ColumnOrName) -> Column:
    return F.year(_col(c))


def age_years(dob: ColumnOrName, as_of: str) -> Column:
    """Fractional age in 365-day years at the date ``as_of`` (yyyy-MM-dd)."""
    return F.datediff(F.lit(as_of).cast("date"), _col(dob)) / F.lit(365)


def strip_spaces(c: ColumnOrName) -> Column:
    """Removes leading and trailing space characters only; tabs stay."""
    return F.btrim(_col(c), F.lit(" "))


def clean_text(c: ColumnOrName) -> Column:
    """Deletes every character but ASCII letters, digits and whitespace, then
    lower-cases. Nothing is trimmed, so words around punctuation fuse."""
    kept = F.regexp_replace(_col(c), f"[^a-zA-Z0-9{WHITESPACE_CLASS}]", "")
    return F.lower(kept)


def normalize_label(c: ColumnOrName) -> Column:
    """Strips edge spaces and upper-cases a short code or label."""
    return F.upper(strip_spaces(c))


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Strips edge spaces, then turns every whitespace run into one space."""
    return F.regexp_replace(strip_spaces(c), f"[{WHITESPACE_CLASS}]+", " ")


def strip_dots(c: ColumnOrName) -> Column:
    return F.replace(_col(c), F.lit("."), F.lit(""))


def recode_allowed(c: ColumnOrName, allowed: Iterable[str], other: str) -> Column:
    """Keeps listed values as they are; everything else, NULL included,
    becomes ``other``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(other))


def band(c: ColumnOrName, bands: Sequence[tuple[str, float | None, float | None]],
         other: str) -> Column:
    """Labels numeric ranges; the first band whose closed ``[lo, hi]`` range
    holds the value wins. ``None`` leaves a side open (and then exclusive is
    not needed because earlier bands already claimed the boundary)."""
    c = _col(c)
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def age_group(age: ColumnOrName) -> Column:
    """``<30`` below 30, ``30-60`` from 30 to 60 inclusive, ``>60`` otherwise
    (NULL age included)."""
    a = _col(age)
    return (F.when(a < 30, F.lit("<30"))
            .when(a.between(30, 60), F.lit("30-60"))
            .otherwise(F.lit(">60")))


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, digits: int = 2) -> Column:
    """``num / den`` rounded half up to ``digits`` places, for non-negative
    integer ``num`` and positive integer ``den``.

    Computed in exact integer arithmetic, so a ratio that lies exactly on a
    half rounds up regardless of binary floating point. A zero ``den`` gives
    NULL.
    """
    scale = 10 ** digits
    n, d = _col(num).cast("long"), _col(den).cast("long")
    top, bottom = n * (2 * scale) + d, d * 2
    # (top - top mod bottom) is a multiple of bottom, so this division is exact.
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, scaled / F.lit(float(scale)))


def midpoint(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    return (_col(lo) + _col(hi)) / F.lit(2)


def join_parts(cols: Sequence[ColumnOrName], sep: str) -> Column:
    """Concatenates parts with a separator; any NULL part gives NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def split_item(c: ColumnOrName, pattern: str, i: int) -> Column:
    """0-based piece of a regex split; a missing piece gives NULL."""
    return F.get(F.split(_col(c), pattern), i)


def array_item(c: ColumnOrName, i: int) -> Column:
    """0-based array element; out of range or a NULL array gives NULL."""
    return F.get(_col(c), i)


def is_missing(c: ColumnOrName, floating: bool) -> Column:
    """NULL, or NaN for floating point columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()
