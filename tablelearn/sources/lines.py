"""Parse raw delimited text held as a table of lines.

A lines table has one row per physical line: (file_name, line_no, line),
line_no 1-based. Keeping file and line number lets every parsed row, and
every rejected line, be traced back to its source. Parsing is done with
built-in column expressions, so it runs in the JVM, needs no shuffle and
scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def strip_cr(col: str = "line") -> Column:
    """A trailing carriage return ends the line and is not data."""
    return F.regexp_replace(F.col(col), "\r$", "")


def csv_rows(
    lines: DataFrame,
    schema: StructType,
    header: bool = True,
    sep: str = ",",
    keep=("file_name", "line_no"),
) -> DataFrame:
    """Parse CSV lines with a declared schema, Spark's CSV rules, PERMISSIVE mode.

    The first line of every file is skipped when `header` is true, whatever it
    holds; blank lines are skipped. Fields split on the separator outside double
    quotes, enclosing quotes are removed, and fields bind by position: missing
    fields are null, fields past the schema are dropped, empty fields are null.
    Case and spaces are kept.
    """
    text = strip_cr()
    rows = lines.select(*keep, text.alias("_text"))
    if header:
        rows = rows.where(F.col("line_no") > 1)
    rows = rows.where(F.col("_text") != "")
    ddl = schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(F.col("_text"), ddl, {"sep": sep, "mode": "PERMISSIVE"})
    # `inline` expands the parsed struct through a Generate node. Filters on
    # the parsed fields then stay above it instead of being pushed down with
    # a copy of the parser per field reference, so each line is parsed once.
    out = rows.select(*keep, parsed.alias("_r")).select(*keep, F.inline(F.array(F.col("_r"))))
    return out.select(
        *keep,
        *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
          else F.col(f.name) for f in schema.fields],
    )


def typed_field(field: Column, sql_type: str) -> Column:
    """Convert one text field; text that is not a whole number in range gives null."""
    return F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast(sql_type))


def delimited_rows(
    lines: DataFrame,
    names: list[str],
    types: list[str] | None = None,
    sep: str = "\t",
    keep=("file_name", "line_no"),
) -> DataFrame:
    """Headerless delimited lines bound by position to `names`.

    Every non-blank line is a row, header-like lines included. Missing fields
    are null and fields past the last name are dropped. With `types`, a field
    that is not an optional sign followed by decimal digits, or that does not
    fit the type, is null while the line's other fields keep their values.
    Without `types`, field text is kept exactly and an empty field is null.
    """
    rows = (
        lines.select(*keep, strip_cr().alias("_text"))
        .where(F.col("_text") != "")
        .select(*keep, F.split(F.col("_text"), sep, -1).alias("_f"))
    )
    cols = []
    for i, name in enumerate(names):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        if types is None:
            cols.append(F.nullif(raw, F.lit("")).alias(name))
        else:
            cols.append(typed_field(raw, types[i]).alias(name))
    return rows.select(*keep, *cols)


def is_whole_number(field: Column, sql_type: str) -> Column:
    """True when the text is an optional sign and digits that fit the type."""
    return F.coalesce(field.rlike(r"^[+-]?[0-9]+$") & field.try_cast(sql_type).isNotNull(), F.lit(False))
