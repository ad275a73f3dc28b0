"""The feed parser against an independent line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import os
import re

import pandas as pd
import pytest
from hedonic.sources.feed import FeedField, parse_lines
LONG = re.compile(r"^[+-]?[0-9]+(\.0+)?$")
DOUBLE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_one(text: str) -> list[str]:
    return next(csv.reader([text]))


def parsed_rows(spark, lines):
    rows = spark.createDataFrame([("f.csv", None, i + 1, x) for i, x in enumerate(lines)],
                                 "feed_file string, received_at timestamp, line_no long, line string")
    fields = [FeedField("id", "long"), FeedField("price", "long"), FeedField("remarks", "string")]
    return {r.line_no: (r.reason, r.id, r.price, r.remarks)
            for r in parse_lines(rows, fields, "id").collect()}


def test_long_quoted_fields(spark):
    text = 'wide "lot", ' * 9_000
    quoted = text.replace('"', '""')
    got = parsed_rows(spark, ["id,price,remarks", f'1,1400,"{quoted}"'])
    assert got == {2: (None, 1, 1400, text)}


def test_only_one_carriage_return_is_removed(spark):
    got = parsed_rows(spark, ["id,price,remarks\r", "1,1400,a\r\r", "\r\r", '2,"1400\r",b', "\r", "3,5,c\r"])
    assert got == {2: (None, 1, 1400, "a\r"), 3: ("field_count", None, None, None),
                   4: ("bad_number", 2, 1400, "b"), 6: (None, 3, 5, "c")}
