"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Several spell a rule out with ``when`` on purpose, because
the shorter built-in gives a different answer on NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: str | Column, lo, hi) -> Column:
    """Cap a value to [lo, hi]; NULL stays NULL.

    ``greatest(lo, least(hi, x))`` would turn NULL into ``lo`` or ``hi``
    because both skip NULL arguments.
    """
    x = col(c)
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def null_sum(cols: Iterable[str | Column]) -> Column:
    """Plain ``+`` over the columns: NULL as soon as any term is NULL."""
    cols = [col(c) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def space_trim(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only (tabs and U+00A0 are content)."""
    return F.trim(col(c), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """True for NULL or a string of only U+0020 spaces."""
    x = col(c)
    return x.isNull() | (space_trim(x) == F.lit(""))


def in_range_or_null(c: str | Column, lo, hi) -> Column:
    """Keep-predicate of a range rule: NULL passes, bounds inclusive."""
    x = col(c)
    return x.isNull() | x.between(lo, hi)


def encode_levels(c: str | Column, levels: Iterable[tuple[str, int]]) -> Column:
    """Ordinal code of ASCII-lower-cased text; anything else is NULL."""
    low = ascii_lower(c)
    out = None
    for text, code in levels:
        out = (F.when(low == F.lit(text), F.lit(code)) if out is None
               else out.when(low == F.lit(text), F.lit(code)))
    return out.cast("int")


def bucketize_intervals(c: str | Column, bins, default: int) -> Column:
    """First matching interval wins; unmatched values and NULL get ``default``.

    ``bins`` holds (lower, upper, code, lower_inclusive) with inclusive upper
    bounds except for an open first bin whose lower is None (``x < upper``).
    """
    x = col(c)
    out = None
    for lo, hi, code, lo_incl in bins:
        if lo is None:
            cond = x < F.lit(hi)
        else:
            cond = (x >= F.lit(lo) if lo_incl else x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(default)).cast("int")


def bucketize_edges(c: str | Column, edges: Iterable[float]) -> Column:
    """Half-open bins: 0 below the first edge, 1 below the second, and so on."""
    x = col(c)
    edges = list(edges)
    out = F.when(x < F.lit(edges[0]), F.lit(0))
    for i, e in enumerate(edges[1:], start=1):
        out = out.when(x < F.lit(e), F.lit(i))
    return out.otherwise(F.lit(len(edges))).cast("int")


def flag_at_least(c: str | Column, threshold) -> Column:
    """1 when the value reaches the threshold, else 0 (NULL gives 0)."""
    return F.when(col(c) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def labelled_bins(c: str | Column, groups, default: str) -> Column:
    """Text label of the first matching inclusive range; NULL and the rest get ``default``."""
    x = col(c)
    out = None
    for label, lo, hi in groups:
        if lo is None:
            cond = x < F.lit(hi)
        else:
            cond = x.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col(c), digits)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 (0/0 is 0)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def shortest_double_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back to the same double, always with a point.

    Spark's double-to-string cast already gives the shortest round-trip digits
    but switches to exponent form below 1e-3 and from 1e7 on; those values are
    rewritten through a decimal cast (which starts from the same shortest
    digits) with trailing zeros removed.
    """
    x = col(c)
    s = x.cast("string")
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""),
                             r"\.$", ".0")
    return F.when(s.contains("E"), plain).otherwise(s)
