"""Parsing raw CSV lines delivered as a table of (file, line number, text).

Each file's first line is its header and fixes the field order, so files may
order fields differently. Lines are split on commas with RFC 4180 double
quotes (a doubled quote inside quotes is a literal quote) by one JVM regular
expression; every later step is a column expression, so parsing runs inside
whole-stage codegen with no Python worker. Each data line ends either
accepted (typed values) or rejected with the first reason that applies:

    field_count     the line has a different number of fields than its header
    bad_number      a numeric field is neither missing nor a valid number
    negative_value  a numeric field is below zero
    missing_id      the key field is missing

Lines equal to their file's header, and lines that are empty once one
trailing carriage return is removed, are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts that mean "missing", compared after unquoting.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A")

# One field per match: a quoted field (closed, or running to the end of an
# unterminated line) or an unquoted run without commas. Each match starts at
# the comma before its field, so a leading comma is added to the line.
# Possessive groups keep the matcher from recursing, however long a field is.
# \z is the end of the text itself; $ would also match before a last line end.
_FIELD = r',("(?:[^"]++|"")*+(?:"|\z)|[^,]*)'
_LONG = r"^[+-]?[0-9]+(\.0+)?\z"
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
NEGATIVE_VALUE = "negative_value"
MISSING_ID = "missing_id"


@dataclass(frozen=True)
class FeedField:
    name: str
    kind: str  # "long", "double" or "string"


def split_fields(text: Column) -> Column:
    """Array of raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes of a quoted field."""
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)"?\z', 1)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_lines(lines: DataFrame, fields: Sequence[FeedField], key: str,
                file_col: str = "feed_file", line_no_col: str = "line_no",
                text_col: str = "line", keep: Sequence[str] = ("received_at",)) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (NULL when accepted).

    Each file's header becomes, once per file, the position of every wanted
    field; data lines meet it through a join on the file (adaptive execution
    broadcasts the header side when it is small). Per line, the fields are
    split, unquoted and mapped to NULL for missing tokens in one pass over the
    field array, and the checks run over the array of wanted fields, so the
    generated code stays small however many fields the feed has.
    """
    clean = F.regexp_replace(F.col(text_col), r"\r\z", "")
    base = lines.select(file_col, line_no_col, text_col, *keep, clean.alias("_clean"))
    names = F.transform(split_fields(F.col("_header")), unquote)
    headers = (base.where(F.col(line_no_col) == 1)
               .select(file_col, F.col("_clean").alias("_header"))
               .select(file_col, "_header", F.size(names).alias("_width"),
                       F.array(*[F.array_position(names, F.lit(f.name)).cast("int")
                                 for f in fields]).alias("_pos")))
    data = (base.where(F.col(line_no_col) > 1).join(headers, file_col, "left")
            .where((F.col("_clean") != "") & ~F.col("_clean").eqNullSafe(F.col("_header"))))
    raw = split_fields(F.col("_clean"))
    vals = F.transform(F.transform(raw, unquote),
                       lambda v: F.when(~v.isin(*MISSING_TOKENS), v))
    data = data.select(file_col, line_no_col, text_col, *keep, "_pos", "_width",
                       F.size(raw).alias("_count"), vals.alias("_vals"))
    # One element_at per wanted field (rather than a lambda over the
    # positions) keeps the split fields a column of their own: the optimizer
    # does not inline an expression referenced many times, so each line is
    # split and unquoted once.
    wanted = F.array(*[
        F.when(F.col("_pos")[i] > 0,
               F.try_element_at(F.col("_vals"), F.greatest(F.col("_pos")[i], F.lit(1))))
        for i in range(len(fields))])
    data = data.select(file_col, line_no_col, text_col, *keep, "_width", "_count",
                       wanted.alias("_tv"))

    kinds = F.array(*[F.lit(f.kind) for f in fields])

    def checks(v, i):
        kind = F.element_at(kinds, i + 1)
        long_bad = ~v.rlike(_LONG) | F.regexp_extract(v, r"^([+-]?[0-9]+)", 1).try_cast("bigint").isNull()
        dbl_bad = ~v.rlike(_DOUBLE) | v.try_cast("double").isNull()
        bad = v.isNotNull() & (F.when(kind == "long", long_bad)
                               .when(kind == "double", dbl_bad).otherwise(F.lit(False)))
        negative = v.isNotNull() & (kind != "string") & ~bad & v.startswith("-") & \
            (v.try_cast("double") < 0)
        return F.struct(bad.alias("bad"), negative.alias("negative"))

    flags = F.transform("_tv", checks)
    data = data.select(file_col, line_no_col, text_col, *keep, "_width", "_count", "_tv",
                       F.exists(flags, lambda f: f["bad"]).alias("_bad"),
                       F.exists(flags, lambda f: f["negative"]).alias("_neg"))

    typed = []
    for i, f in enumerate(fields):
        t = F.col("_tv")[i]
        if f.kind == "long":
            val = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
        elif f.kind == "double":
            val = t.try_cast("double")
        else:
            val = t
        typed.append(val.alias(f.name))
    key_pos = [f.name for f in fields].index(key)
    reason = (F.when(F.col("_width").isNull() | (F.col("_count") != F.col("_width")),
                     F.lit(FIELD_COUNT))
              .when(F.col("_bad"), F.lit(BAD_NUMBER))
              .when(F.col("_neg"), F.lit(NEGATIVE_VALUE))
              .when(F.col("_tv")[key_pos].isNull(), F.lit(MISSING_ID)))
    out = data.select(file_col, line_no_col, text_col, *keep, reason.alias("reason"), *typed)
    # Emitting the parsed row through a one-element inline keeps later
    # filters on the outcome (accepted or refused) above the parse: the
    # optimizer does not push a filter on generated columns below the
    # generator, so each line is parsed once instead of once per filter term.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def accepted(parsed: DataFrame, fields: Sequence[FeedField], file_col: str = "feed_file",
             line_no_col: str = "line_no", keep: Sequence[str] = ("received_at",)) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        file_col, F.col(line_no_col).cast("long").alias(line_no_col), *keep,
        *[f.name for f in fields])


def rejected(parsed: DataFrame, file_col: str = "feed_file", line_no_col: str = "line_no",
             text_col: str = "line") -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        file_col, F.col(line_no_col).cast("long").alias(line_no_col), "reason", text_col)
