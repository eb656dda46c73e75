import math

import pytest
from pyspark.sql import functions as F

from aurum.plans import analytics
from tests.conftest import assert_matches_sql, duck_for, data_folder

CASES = [
    (analytics.wage_series_filter, analytics.WAGE_SERIES_FILTER_SQL),
    (analytics.area_allow_list, analytics.AREA_ALLOW_LIST_SQL),
    (analytics.wage_fx_lookup, analytics.WAGE_FX_LOOKUP_SQL),
    (analytics.wages_in_gold_all_datasets, analytics.WAGES_IN_GOLD_ALL_DATASETS_SQL),
    (analytics.wage_pair_join, analytics.WAGE_PAIR_JOIN_SQL),
    (analytics.prior_year_wage_join, analytics.PRIOR_YEAR_WAGE_JOIN_SQL),
    (analytics.unit_currency_prefix, analytics.UNIT_CURRENCY_PREFIX_SQL),
    (analytics.area_slugs, analytics.AREA_SLUGS_SQL),
    (analytics.history_area_slice, analytics.HISTORY_AREA_SLICE_SQL),
    (analytics.history_dedup, analytics.HISTORY_DEDUP_SQL),
    (analytics.history_gap_years, analytics.HISTORY_GAP_YEARS_SQL),
    (analytics.history_price_join, analytics.HISTORY_PRICE_JOIN_SQL),
    (analytics.history_union_new_year, analytics.HISTORY_UNION_NEW_YEAR_SQL),
    (analytics.history_quality_report, analytics.HISTORY_QUALITY_REPORT_SQL),
    (analytics.prior_year_value_join, analytics.PRIOR_YEAR_VALUE_JOIN_SQL),
    (analytics.yoy_change_forms, analytics.YOY_CHANGE_FORMS_SQL),
    (analytics.growth_outliers, analytics.GROWTH_OUTLIERS_SQL),
    (analytics.gap_fill_interpolation, analytics.GAP_FILL_INTERPOLATION_SQL),
    (analytics.indicator_coverage, analytics.INDICATOR_COVERAGE_SQL),
    (analytics.wage_to_output_ratio, analytics.WAGE_TO_OUTPUT_RATIO_SQL),
    (analytics.long_run_growth_in_gold, analytics.LONG_RUN_GROWTH_IN_GOLD_SQL),
    (analytics.currency_union_totals, analytics.CURRENCY_UNION_TOTALS_SQL),
    (analytics.metric_growth_in_gold, analytics.METRIC_GROWTH_IN_GOLD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb_sql(spark, job, sql, folder):
    base = data_folder(folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-7)


EXACT_DISTINCT = """
SELECT indicator.id, count(DISTINCT upper(trim(countryiso3code))) FILTER (WHERE upper(trim(countryiso3code)) <> '')
FROM indicator_values GROUP BY 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_areas_within_five_percent(spark, folder):
    base = data_folder(folder)
    exact = dict(duck_for(base).execute(EXACT_DISTINCT).fetchall())
    got = {r["indicator"]: r["areas"] for r in analytics.approx_distinct_areas(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_within_one_percent_rank(spark, folder):
    base = data_folder(folder)
    changes = analytics._defined_changes(spark, base).groupBy("indicator", "year").agg(
        F.sort_array(F.collect_list("change")).alias("cs")
    )
    exact = {(r["indicator"], r["year"]): r["cs"] for r in changes.collect()}
    got = analytics.approx_change_quantiles(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        cs = exact[(r["indicator"], r["year"])]
        n = len(cs)
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, c in enumerate(cs) if c == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    base = data_folder(folder)
    rows = duck_for(base).execute(
        "SELECT coalesce(nullif(upper(trim(countryiso3code)), ''), '') a, count(*) / sum(count(*)) OVER () "
        "FROM indicator_values GROUP BY 1"
    ).fetchall()
    share = dict(rows)
    got = {r["area"]: r["share"] for r in analytics.heavy_hitter_areas(spark, base).collect()}
    for a, s in share.items():
        if s >= 0.02:
            assert a in got
        if s < 0.01:
            assert a not in got
    for a, s in got.items():
        assert abs(s - share[a]) <= 0.005
