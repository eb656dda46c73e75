"""Bringing the stored published tables up to date, with a list of the rows that come and go.

The five tables are stored as one publication, numbered versions of which stand side by side. A version counts once
its rows are complete, and its list of changes is written before them. A run that stops half-way therefore
leaves the old publication in force, and the next run works out the same changes again. Old versions stay.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.plans import published
from aurum.plans.snapshots import DEFAULT_YEAR
from aurum.session import work_folder
from aurum.sources import paths
from aurum.sources.tables import Inputs

PUBLISHED_AT = datetime(2026, 9, 1, tzinfo=timezone.utc)
TABLES = {
    "minimum_wage": published.minimum_wage_in_gold,
    "average_wage": published.average_wage_in_gold,
    "gdp_ppp": published.gdp_ppp_in_gold,
    "gdp_ppp_per_capita": published.gdp_per_capita_in_gold,
    "current_account_balance": published.current_account_in_gold,
}
REPORTED = ("metric", "country_iso3_code", "country_region", "dollars", "gold_kg", "change_in_gold_pct")


def publication_rows(inputs: Inputs, year: int) -> DataFrame:
    """All rows of the five published tables in one form; ``others`` holds the amounts that have no column here."""
    parts = []
    for metric, table in TABLES.items():
        rows = table(inputs.spark, inputs, year)
        dollars = next(name for name in rows.columns if name in (f"{metric}_dollars", f"latest_{metric}_dollars"))
        reported = {"country_iso3_code": "country_iso3_code", "country_region": "country_region", "dollars": dollars, "gold_kg": f"{metric}_gold", "change_in_gold_pct": rows.columns[-1]}
        others = [name for name in rows.columns if name not in reported.values()]
        parts.append(rows.select(
            F.lit(metric).alias("metric"), *[F.col(name).alias(column) for column, name in reported.items()],
            F.array(*others).cast("array<double>").alias("others"),
        ))
    return reduce(DataFrame.unionByName, parts)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one of two bags has more often than the other, as often as it has them more, with ``change``."""
    both = new.withColumn("_more", F.lit(1)).unionByName(old.withColumn("_more", F.lit(-1)))
    counted = both.groupBy(*old.columns).agg(F.sum("_more").alias("_more")).where("_more != 0")
    change = F.when(F.col("_more") > 0, "added").otherwise("removed")
    return counted.select(F.explode(F.array_repeat(change, F.abs("_more").cast("int"))).alias("change"), *old.columns)


class Publication:
    """The published tables under one folder: the version in force and the changes that led to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _versions(self) -> list[int]:
        return sorted(int(name[2:]) for name in paths.children(self.spark, self.folder) if name.startswith("v-"))

    def _path(self, version: int, part: str) -> str:
        return f"{self.folder}/v-{version:08d}/{part}"

    def current(self) -> int | None:
        """Number of the version in force; None before the first."""
        return next((v for v in reversed(self._versions()) if paths.is_complete(self.spark, self._path(v, "rows"))), None)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self._path(self.current(), "rows"))

    def update(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the publication in force and return the rows that this adds or removes.

        Without a change no new version is written.
        """
        before, version = self.current(), max(self._versions(), default=-1) + 1
        old = rows.limit(0) if before is None else self.rows()
        row_changes(old, rows).write.parquet(self._path(version, "changes"))
        changes = self.spark.read.schema(f"change string, {_ddl(rows)}").parquet(self._path(version, "changes"))
        if before is None or not changes.isEmpty():
            added, removed = (changes.where(F.col("change") == kind).drop("change") for kind in ("added", "removed"))
            # What the old rows and the added ones have more than the removed ones is the new publication.
            row_changes(removed, old.unionByName(added)).drop("change").write.parquet(self._path(version, "rows"))
        return changes


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)


def publication_update(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, published_at: datetime = PUBLISHED_AT) -> DataFrame:
    """Publish what had landed by ``published_at``, bring that up to date and return every row added or removed."""
    now = Inputs(spark, base_dir)
    then = Inputs(
        spark, base_dir,
        indicator_values=now.indicator_values().where(F.col("loaded_at") <= F.lit(published_at)),
        wage_rows=now.wage_rows().where(F.col("fetched_at") <= F.lit(published_at)),
    )
    publication = Publication(spark, work_folder(spark, "publication"))
    publication.update(publication_rows(then, year))
    return publication.update(publication_rows(now, year)).select("change", *REPORTED)


def _publication_sql(name: str, known: str) -> str:
    """The rows of all five tables as a table expression, with only the landed rows that ``known`` lets through."""
    tables = {
        "minimum_wage": (published.MINIMUM_WAGE_IN_GOLD_SQL, "minimum_wage_dollars", "percentage_change_from_past_year"),
        "average_wage": (published.AVERAGE_WAGE_IN_GOLD_SQL, "average_wage_dollars", "percentage_change_from_past_year"),
        "gdp_ppp": (published.GDP_PPP_IN_GOLD_SQL, "latest_gdp_ppp_dollars", "percentage_change_in_gold"),
        "gdp_ppp_per_capita": (published.GDP_PER_CAPITA_IN_GOLD_SQL, "latest_gdp_ppp_per_capita_dollars", "percentage_change_in_gold"),
        "current_account_balance": (published.CURRENT_ACCOUNT_IN_GOLD_SQL, "latest_current_account_balance_dollars", "percentage_change_in_gold"),
    }
    parts = []
    for metric, (sql, dollars, change) in tables.items():
        for table, landed in (("indicator_values", "loaded_at"), ("wage_rows", "fetched_at")):
            sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {landed} {known})")
        parts.append(
            f"SELECT '{metric}' AS metric, country_iso3_code, country_region, {dollars} AS dollars, {metric}_gold AS gold_kg, "
            f"{change} AS change_in_gold_pct, CAST(t AS VARCHAR) AS whole FROM ({sql}) t"
        )
    return f"{name} AS (" + "\nUNION ALL ".join(parts) + ")"


PUBLICATION_UPDATE_SQL = (
    "WITH " + _publication_sql("old_rows", "<= TIMESTAMPTZ '2026-09-01 00:00:00+00'") + ",\n" + _publication_sql("new_rows", "IS NOT NULL") + """
SELECT 'added' AS change, * EXCLUDE (whole) FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
UNION ALL SELECT 'removed', * EXCLUDE (whole) FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
"""
)
