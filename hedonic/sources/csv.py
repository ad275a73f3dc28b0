"""Reading headed CSV files whose missing values use several text tokens.

Spark's CSV reader takes one ``nullValue``; files written by other tools mark
missing values with many spellings (``NA``, ``N/A``, ``null``, ``#N/A``...).
All columns are read as text, the tokens become NULL, and only then are
values cast to the requested types, so a token never fails a numeric cast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hedonic.session import concurrently

# Texts read as missing by default (the default NA spellings of common
# data-frame libraries, the empty string included).
DEFAULT_NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                     "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                     "n/a", "nan", "null")


def header_groups(spark: SparkSession, path: str, options: dict[str, object]) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by their header. Only first lines are read."""
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    headers = concurrently([lambda f=f: tuple(spark.read.options(**options).csv(f).columns) for f in files], 8)
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   na_tokens: Sequence[str] = DEFAULT_NA_TOKENS, multi_line: bool = False) -> DataFrame:
    """Typed rows of headed CSV files at ``path`` (a file, folder or glob).

    Columns are matched by header name, so files may order them differently;
    files with the same header are read together. Further columns of a file are
    left out, and one that a file lacks is an error. A value that cannot be cast
    to its column's type becomes NULL (``try_cast``) rather than failing the job.
    ``multi_line`` allows line breaks within quotes, at the price that a file is
    read by one task.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": multi_line,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\u0000", "emptyValue": ""}
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        clean = F.when(~text.isin(*na_tokens), text)
        cols.append((clean if isinstance(f.dataType, StringType)
                     else clean.try_cast(f.dataType)).alias(f.name))
    parts = [spark.read.options(**options).csv(files).select(*cols)
             for files in header_groups(spark, path, options).values()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
