"""Comparisons and revisions against their DuckDB statements and small made-up tables."""

import pytest

from aurum.plans import comparisons, revisions
from aurum.sources.tables import Inputs
from tests.conftest import assert_matches_sql, data_folder

CASES = [
    (comparisons.gender_wage_gap, comparisons.GENDER_WAGE_GAP_SQL),
    (comparisons.gold_price_in_currencies, comparisons.GOLD_PRICE_IN_CURRENCIES_SQL),
    (comparisons.dollar_gains_gold_losses, comparisons.DOLLAR_GAINS_GOLD_LOSSES_SQL),
    (comparisons.growth_peer_groups, comparisons.GROWTH_PEER_GROUPS_SQL),
    (revisions.indicator_value_versions, revisions.INDICATOR_VALUE_VERSIONS_SQL),
    (revisions.uncoded_record_gap_fill, revisions.UNCODED_RECORD_GAP_FILL_SQL),
    (revisions.history_revision_refresh, revisions.HISTORY_REVISION_REFRESH_SQL),
    (revisions.history_backfill, revisions.HISTORY_BACKFILL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, job, sql, folder):
    base = data_folder(folder)
    assert assert_matches_sql(job(spark, base), sql, base, rel=1e-7)


def test_runs_of_dollar_gains_that_are_gold_losses(spark):
    # Made-up prices double each year up to 2004. Wages grow more slowly, but fall in 2003, and are unknown in 2006.
    prices = [(i, 2000 + i, None, 10.0 * 2**i) for i in range(5)] + [(5, 2005, None, 170.0), (6, 2006, None, 300.0)]
    wages = {2000: 100.0, 2001: 110.0, 2002: 121.0, 2003: 120.0, 2004: 150.0, 2005: 300.0, 2006: None}
    rows = [("XAB", "xab", year, wage, None, -1.0, None, None) for year, wage in wages.items()]
    columns = "country_iso3_code string, country_name string, year int, minimum_wage double, average_wage double, gdp_ppp_dollars double, gdp_ppp_per_capita_dollars double, current_account_balance_dollars double"
    inputs = Inputs(
        spark, "", history_rows=spark.createDataFrame(rows, columns),
        gold_prices=spark.createDataFrame(prices, "row_id long, year int, usd_per_troy_ounce double, usd_per_kg double"),
    )
    found = comparisons.dollar_gains_gold_losses(spark, inputs).collect()
    assert sorted((r.metric, r.first_year, r.last_year, r.years, round(r.dollars_pct, 6), round(r.gold_pct, 6)) for r in found) == [
        ("minimum_wage", 2001, 2002, 2, 21.0, -69.75),
        ("minimum_wage", 2004, 2004, 1, 25.0, -37.5),
    ]
