"""Landed input tables, read by name from a folder of Parquet files.

Only the columns a job selects are read: Catalyst prunes the scan to them and pushes the
job's filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the yearly job, one Parquet file or folder each.
INPUT_TABLES = (
    "areas",
    "gold_prices",
    "spot_quotes",
    "indicator_values",
    "indicator_pages",
    "wage_rows",
    "history_rows",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


class Inputs:
    """The landed tables of one folder, read lazily.

    Tables given by name stand in for the folder's own. An Inputs can be given wherever a job takes a
    folder, so a run can feed the same jobs with tables it has brought up to date.
    """

    def __init__(self, spark: SparkSession, base_dir: str | Inputs, **tables: DataFrame):
        self.spark = spark
        self.base_dir = base_dir.base_dir if isinstance(base_dir, Inputs) else base_dir
        self.tables = {**(base_dir.tables if isinstance(base_dir, Inputs) else {}), **tables}

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.base_dir, name)

    def areas(self) -> DataFrame:
        return self.table("areas")

    def gold_prices(self) -> DataFrame:
        return self.table("gold_prices")

    def spot_quotes(self) -> DataFrame:
        return self.table("spot_quotes")

    def indicator_values(self) -> DataFrame:
        return self.table("indicator_values")

    def indicator_pages(self) -> DataFrame:
        return self.table("indicator_pages")

    def wage_rows(self) -> DataFrame:
        return self.table("wage_rows")

    def history_rows(self) -> DataFrame:
        return self.table("history_rows")
