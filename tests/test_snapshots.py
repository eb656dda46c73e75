import pytest

from aurum.plans import snapshots
from tests.conftest import assert_matches_sql, data_folder

CASES = [
    (snapshots.indicator_yoy, snapshots.INDICATOR_YOY_SQL),
    (snapshots.indicator_silver, snapshots.INDICATOR_SILVER_SQL),
    (snapshots.indicator_rule_counts, snapshots.INDICATOR_RULE_COUNTS_SQL),
    (snapshots.indicator_yoy_all, snapshots.INDICATOR_YOY_ALL_SQL),
    (snapshots.exchange_rates, snapshots.EXCHANGE_RATES_SQL),
    (snapshots.last_rate_per_currency_compat, snapshots.LAST_RATE_PER_CURRENCY_COMPAT_SQL),
    (snapshots.area_currency_rates, snapshots.AREA_CURRENCY_RATES_SQL),
    (snapshots.shared_currency_rate_conflicts, snapshots.SHARED_CURRENCY_RATE_CONFLICTS_SQL),
    (snapshots.wages_with_fx, snapshots.WAGES_WITH_FX_SQL),
    (snapshots.wage_silver, snapshots.WAGE_SILVER_SQL),
    (snapshots.wage_rule_counts, snapshots.WAGE_RULE_COUNTS_SQL),
    (snapshots.indicator_panel_wide, snapshots.INDICATOR_PANEL_WIDE_SQL),
    (snapshots.economic_panel, snapshots.ECONOMIC_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_snapshot_matches_duckdb_sql(spark, job, sql, folder):
    base = data_folder(folder)
    assert_matches_sql(job(spark, base), sql, base)
