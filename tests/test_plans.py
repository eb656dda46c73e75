"""Physical plans: filters reach the scan, dimensions are broadcast, no Python or cartesian steps."""

import pytest

from aurum.plans import analytics, feeds, published, snapshots
from tests.conftest import data_folder

JOBS = [
    snapshots.indicator_yoy,
    snapshots.exchange_rates,
    snapshots.wage_silver,
    snapshots.economic_panel,
    published.gdp_ppp_in_gold,
    published.minimum_wage_in_gold,
    published.country_history_in_gold,
    feeds.parse_indicator_pages,
    feeds.fx_from_pages,
    analytics.prior_year_wage_join,
    analytics.heavy_hitter_areas,
    analytics.currency_union_totals,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = plan_text(job(spark, data_folder("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_indicator_filters_reach_the_scan(spark):
    plan = plan_text(snapshots.indicator_yoy(spark, data_folder("sf0.001")))
    assert "EqualTo(indicator.id,EC.GDP.PPP.USD)" in plan
    assert "In(date, [2023,2024]" in plan
    assert "ReadSchema: struct<load_id:bigint,pos:int,indicator:struct<id:string>" in plan


def test_snapshot_scans_indicator_records_once(spark):
    plan = plan_text(snapshots.indicator_yoy(spark, data_folder("sf0.001")))
    assert plan.count("indicator_values.parquet") == 1


def test_area_dimension_is_broadcast(spark):
    plan = plan_text(snapshots.exchange_rates(spark, data_folder("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_heavy_hitter_total_reuses_the_per_area_counts(spark):
    df = analytics.heavy_hitter_areas(spark, data_folder("sf0.001"))
    df.collect()
    assert "ReusedExchange" in plan_text(df)


def test_repeated_records_are_counted_in_tasks_of_limited_size(spark, monkeypatch):
    base = data_folder("sf0.001")
    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 100)
    tasks = spark.read.parquet(f"{base}/indicator_values.parquet").count() // 100 + 1
    assert f", {tasks}), REPARTITION_BY_NUM" in plan_text(feeds.landed_record_repeats(spark, base))
