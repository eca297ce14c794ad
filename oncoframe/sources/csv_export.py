"""CSV export of a DataFrame: header per file, NULL as an empty field, exact round trip.

Each row is rendered to one CSV line with built-in expressions, then written
by Spark's CSV writer as a single pre-rendered column whose name is the header
line. The writer's own quoting is switched off (no quote character, a
separator that never occurs), so what lands in the files is exactly the
rendered text, and every part file still starts with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe.functions import columns as C

_NEEDS_QUOTES = r'[",\r\n]|^ | $'
_UNUSED_SEPARATOR = "\u0001"


def csv_field(c: str, type_name: str) -> Column:
    """One field's CSV text: NULL empty, '' as two quotes, quoted when needed."""
    x = F.col(c)
    if type_name == "string":
        quoted = F.concat(F.lit('"'), F.regexp_replace(x, '"', '""'), F.lit('"'))
        text = F.when(x == "", F.lit('""')).when(x.rlike(_NEEDS_QUOTES), quoted).otherwise(x)
    elif type_name in ("double", "float"):
        text = C.shortest_double_text(x)
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame, columns: list[str] | None = None) -> tuple[str, DataFrame]:
    """(header line, DataFrame of one rendered ``line`` per row)."""
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    header = ",".join(columns)
    line = F.concat_ws(",", *[csv_field(c, types[c]) for c in columns])
    return header, df.select(line.alias("line"))


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write UTF-8 CSV part files, each beginning with the header; returns the header."""
    header, lines = csv_lines(df, columns)
    (lines.withColumnRenamed("line", header).write.mode("errorifexists")
          .option("header", True).option("sep", _UNUSED_SEPARATOR).option("quote", "")
          .option("escapeQuotes", False).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
          .csv(path))
    return header
