"""Headed CSV files with several missing-value spellings."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from hedonic.sources.csv import DEFAULT_NA_TOKENS, read_csv_table


def test_na_tokens_become_null_before_casting(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "sales.csv")
    # Made-up rows: "NA" and other tokens mark missing values in every column.
    with open(path, "w") as f:
        f.write('id,x,c\n1,2.5,A\n2,NA,NA\n3,,"B, west"\n4,#N/A,null\n5,abc,N/A\n')
    schema = StructType([StructField("id", LongType()), StructField("x", DoubleType()),
                         StructField("c", StringType())])
    rows = {r["id"]: r for r in read_csv_table(spark, path, schema).collect()}
    assert rows[1]["x"] == 2.5 and rows[1]["c"] == "A"
    assert rows[2]["x"] is None and rows[2]["c"] is None
    assert rows[3]["x"] is None and rows[3]["c"] == "B, west"
    assert rows[4]["x"] is None and rows[4]["c"] is None
    assert rows[5]["x"] is None and rows[5]["c"] is None


def test_columns_follow_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    # Made-up rows in files that order their columns differently.
    for name, text in {"a.csv": "c,id,more\n A ,1,x\n", "b.csv": 'id,c\n2,"say ""hi"", NA"\n3,na\n'}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    schema = StructType([StructField("id", LongType()), StructField("c", StringType())])
    rows = {r["id"]: r["c"] for r in read_csv_table(spark, folder, schema).collect()}
    assert rows == {1: " A ", 2: 'say "hi", NA', 3: "na"}


@pytest.mark.parametrize("token", DEFAULT_NA_TOKENS)
def test_every_token_is_null_in_any_column(spark, token):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(f'id,c,d\n1,{token},"{token}"\n')
    schema = StructType([StructField("id", LongType()), StructField("c", StringType()), StructField("d", LongType())])
    assert [tuple(r) for r in read_csv_table(spark, folder, schema).collect()] == [(1, None, None)]
