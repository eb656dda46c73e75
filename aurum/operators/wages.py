"""Wage lines of the earnings feed: counted files, typing, filters, FX and year pairing.

A (dataset, year) may have been fetched several times; only its latest file counts (greatest
fetched_at, then file_id). The file pick aggregates the lines down to one row per
(dataset, year) before anything is joined back, and the join back is a semi join that
adaptive execution turns into a broadcast once it has measured that small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import (
    area_prefix,
    blank_to_null,
    currency_of_unit,
    parse_decimal,
)
from aurum.operators.dims import bounded

# Earnings datasets of the published tables.
AVERAGE_WAGE = "EARN_AVG_AN"
MINIMUM_WAGE = "EARN_MIN_CUR"
CORE_DATASETS = (AVERAGE_WAGE, MINIMUM_WAGE)
# Panel column of each core dataset.
WAGE_COLUMNS = {MINIMUM_WAGE: "minimum_wage", AVERAGE_WAGE: "average_wage"}

# Columns every wage line must carry, by header name.
REQUIRED_COLUMNS = (
    "REF_AREA",
    "MEASURE",
    "UNIT_MEASURE",
    "SEX",
    "PAY_PERIOD",
    "PRICE_BASE",
    "TIME_PERIOD",
    "OBS_VALUE",
    "OBS_STATUS",
)


def latest_files(wage_rows: DataFrame) -> DataFrame:
    """The counted file of each (MEASURE, TIME_PERIOD): columns MEASURE, TIME_PERIOD, file_id."""
    return (
        wage_rows.groupBy("MEASURE", "TIME_PERIOD")
        .agg(F.max(F.struct("fetched_at", "file_id")).alias("_f"))
        .select("MEASURE", "TIME_PERIOD", F.col("_f.file_id").alias("file_id"))
    )


def counted_lines(wage_rows: DataFrame) -> DataFrame:
    """Lines of counted files only; lines of superseded fetches are dropped."""
    return wage_rows.join(latest_files(wage_rows).select("file_id"), "file_id", "left_semi")


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wage lines with typed fields.

    Columns: file_id, line_no, dataset, year, ref_area, area_prefix, unit_measure, currency,
    sex, pay_period, price_base, value, obs_status, value_unreadable, then ``keep`` as they are.
    """
    raw = F.trim(F.col("OBS_VALUE"))
    value = parse_decimal("OBS_VALUE")
    return lines.select(
        "file_id",
        "line_no",
        F.col("MEASURE").alias("dataset"),
        F.col("TIME_PERIOD").try_cast("int").alias("year"),
        F.col("REF_AREA").alias("ref_area"),
        area_prefix("REF_AREA").alias("area_prefix"),
        F.col("UNIT_MEASURE").alias("unit_measure"),
        currency_of_unit("UNIT_MEASURE").alias("currency"),
        F.col("SEX").alias("sex"),
        F.col("PAY_PERIOD").alias("pay_period"),
        F.col("PRICE_BASE").alias("price_base"),
        value.alias("value"),
        F.col("OBS_STATUS").alias("obs_status"),
        ((F.coalesce(F.length(raw), F.lit(0)) > 0) & value.isNull()).alias("value_unreadable"),
        *keep,
    )


def annual_current(lines: DataFrame) -> DataFrame:
    """Annual wages at current prices: PAY_PERIOD exactly 'A' and PRICE_BASE exactly 'V'."""
    return lines.where((F.col("PAY_PERIOD") == "A") & (F.col("PRICE_BASE") == "V"))


def quarantine_reason(areas: DataFrame, lines: DataFrame) -> DataFrame:
    """Counted lines with the first reason that makes them unusable (NULL when usable).

    Reasons in order: no_area, bad_value, no_value, unknown_area.
    Columns: file_id, line_no, REF_AREA, OBS_VALUE, reason.
    """
    known = bounded(areas.select(F.col("area_code").alias("_prefix"), F.lit(True).alias("_known")))
    raw = F.trim(F.col("OBS_VALUE"))
    df = lines.withColumn("_prefix", area_prefix("REF_AREA")).join(known, "_prefix", "left")
    reason = (
        F.when(blank_to_null("REF_AREA").isNull(), "no_area")
        .when((F.coalesce(F.length(raw), F.lit(0)) > 0) & parse_decimal("OBS_VALUE").isNull(), "bad_value")
        .when(F.coalesce(F.length(raw), F.lit(0)) == 0, "no_value")
        .when(F.col("_known").isNull(), "unknown_area")
    )
    return df.select("file_id", "line_no", "REF_AREA", "OBS_VALUE", reason.alias("reason"))


def with_rate(lines: DataFrame, rates: DataFrame, year_col: str = "year", prefix: str = "") -> DataFrame:
    """Attach the rate of each line's currency for its year (NULL when unknown).

    ``lines`` has ``currency`` and ``year_col``; ``rates`` is the exchange-rate table.
    """
    r = bounded(rates).select(
        F.col("currency").alias("_cur"), F.col("year").alias("_yr"), F.col("rate").alias(f"{prefix}rate")
    )
    cond = (F.col("currency") == F.col("_cur")) & (F.col(year_col) == F.col("_yr"))
    return lines.join(r, cond, "left").drop("_cur", "_yr")


def wage_lines(wage_rows: DataFrame, datasets: list[str] | tuple[str, ...] | None, years: list[int] | None) -> DataFrame:
    """Typed annual current-price lines of counted files for the given datasets and years."""
    df = wage_rows
    if datasets is not None:
        df = df.where(F.col("MEASURE").isin(list(datasets)))
    if years is not None:
        df = df.where(F.col("TIME_PERIOD").isin([str(y) for y in years]))
    return typed_lines(annual_current(counted_lines(df)))


def pair_with_previous_year(cur: DataFrame, prev: DataFrame, by: list[str]) -> DataFrame:
    """Left-pair each line with every line of the previous year of equal ``by`` and area.

    Bag semantics: k lines and m prior lines give k*m rows. NULL or blank areas never pair.
    ``cur`` and ``prev`` carry ref_area; ``prev`` columns are renamed by the caller.
    """
    cond = [cur["ref_area"] == prev["_p_ref_area"], F.length(F.trim(cur["ref_area"])) > 0]
    cond += [cur[c] == prev[f"_p_{c}"] for c in by]
    return cur.join(prev, cond, "left")


def wages_with_fx_datasets(wage_rows: DataFrame, rates: DataFrame, datasets, year: int) -> DataFrame:
    """Annual current-price wages of several datasets for ``year``, with prior-year values and rates.

    One scan of the wage lines serves every dataset. Each year-Y line pairs with every Y-1
    line of the same dataset and equal REF_AREA; each year keeps its own unit's currency and
    rate. Columns: dataset, REF_AREA, UNIT_MEASURE, SEX, OBS_VALUE, OBS_STATUS,
    PREVIOUS_YEAR_OBS_VALUE, PREVIOUS_YEAR_EXCHANGE_RATE, EXCHANGE_RATE.
    """
    lines = wage_lines(wage_rows, list(datasets), [year, year - 1])
    cur = with_rate(lines.where(F.col("year") == year), rates)
    prev = with_rate(lines.where(F.col("year") == year - 1), rates, prefix="prev_").select(
        F.col("dataset").alias("_p_dataset"),
        F.col("ref_area").alias("_p_ref_area"),
        F.col("value").alias("PREVIOUS_YEAR_OBS_VALUE"),
        F.col("prev_rate").alias("PREVIOUS_YEAR_EXCHANGE_RATE"),
    )
    return pair_with_previous_year(cur, prev, ["dataset"]).select(
        "dataset",
        F.col("ref_area").alias("REF_AREA"),
        F.col("unit_measure").alias("UNIT_MEASURE"),
        F.col("sex").alias("SEX"),
        F.col("value").alias("OBS_VALUE"),
        F.col("obs_status").alias("OBS_STATUS"),
        "PREVIOUS_YEAR_OBS_VALUE",
        "PREVIOUS_YEAR_EXCHANGE_RATE",
        F.col("rate").alias("EXCHANGE_RATE"),
    )


def wages_with_fx(wage_rows: DataFrame, rates: DataFrame, dataset: str, year: int) -> DataFrame:
    """``wages_with_fx_datasets`` for one dataset, without the dataset column."""
    return wages_with_fx_datasets(wage_rows, rates, [dataset], year).drop("dataset")
