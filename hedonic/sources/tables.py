"""Reading the input tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOUSE_SALES = "house_sales"
FOLD_PLAN = "fold_plan"
SALE_FEED_LINES = "sale_feed_lines"
SCORING_REQUESTS = "scoring_requests"
REQUEST_OUTCOMES = "request_outcomes"
SALE_LOCATIONS = "sale_locations"
MODEL_SPECS = "model_specs"
LEVEL_CODES = "level_codes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def house_sales(self) -> DataFrame:
        return self.read(HOUSE_SALES)

    @property
    def fold_plan(self) -> DataFrame:
        return self.read(FOLD_PLAN)

    @property
    def sale_feed_lines(self) -> DataFrame:
        return self.read(SALE_FEED_LINES)

    @property
    def scoring_requests(self) -> DataFrame:
        return self.read(SCORING_REQUESTS)

    @property
    def request_outcomes(self) -> DataFrame:
        return self.read(REQUEST_OUTCOMES)

    @property
    def sale_locations(self) -> DataFrame:
        return self.read(SALE_LOCATIONS)

    @property
    def model_specs(self) -> DataFrame:
        return self.read(MODEL_SPECS)

    @property
    def level_codes(self) -> DataFrame:
        return self.read(LEVEL_CODES)
