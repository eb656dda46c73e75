"""Loads against all earlier ones, from sketches and from all values."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from aurum.plans import drift
from aurum.sources.tables import read_table
from tests.conftest import data_folder


def near_rank(values, found, q):
    """Whether a found quantile is one of the values, at most 2 percent of them (or one) away from its rank."""
    values, rank = sorted(values), math.ceil(q * len(values))
    first, last = bisect_left(values, found) + 1, bisect_right(values, found)
    room = max(0.02 * len(values), 1)
    return first <= last and first - room <= rank <= last + room


def test_sketches_agree_with_all_values(spark):
    rows = drift.load_drift_report(spark, data_folder("odd")).collect()
    loads = defaultdict(dict)
    for r in read_table(spark, data_folder("odd"), "indicator_values").collect():
        loads[r.indicator.id, r.loaded_at, r.load_id][r.pos] = (r.value, (r.countryiso3code or "").strip().upper())
    assert len(rows) == len(loads)
    found = {(r.indicator, r.load_id): r for r in rows}
    values, areas = defaultdict(list), defaultdict(set)
    for (indicator, _, load_id), records in sorted(loads.items()):
        row, before = found[indicator, load_id], values[indicator]
        own = [v for v, _ in records.values() if v is not None]
        here = {a for _, a in records.values() if a}
        assert (row.value_count, row.earlier_count) == (len(own), len(before))
        assert near_rank(own, row.median, 0.5) if own else row.median is None
        for name, q in (("earlier_p05", 0.05), ("earlier_median", 0.5), ("earlier_p95", 0.95)):
            assert near_rank(before, row[name], q) if before else row[name] is None
        if own and before:
            assert math.isclose(row.outside_share, sum(not row.earlier_p05 <= v <= row.earlier_p95 for v in own) / len(own))
        else:
            assert row.outside_share is None
        assert abs(row.areas - len(here)) <= 0.05 * len(here)
        assert abs(row.earlier_areas - len(areas[indicator])) <= 0.05 * len(areas[indicator])
        before += own
        areas[indicator] |= here


def test_a_new_load_is_judged_without_the_records_of_earlier_ones(spark, scratch_dir):
    # Made-up loads: the third one comes in thousands.
    schema = "load_id long, pos int, indicator string, loaded_at timestamp, area string, value double"
    load = lambda i, factor: spark.range(100).selectExpr(
        f"{i}L as load_id", "cast(id as int) as pos", "'EC.A' as indicator", f"timestamp_seconds({i}) as loaded_at",
        "concat('X', id) as area", f"cast(id as double) * {factor} as value",
    )
    for i in (1, 2):
        drift.store_summaries(load(i, 1), f"{scratch_dir}/loads")
    summaries = drift.store_summaries(load(3, 1000).unionByName(load(2, 1)), f"{scratch_dir}/loads")
    assert summaries.count() == 3
    row = drift.drift(summaries, load(3, 1000), f"{scratch_dir}/new").collect()
    assert len(row) == 1 and row[0].earlier_count == 200 and row[0].outside_share == 1.0  # 0 is below the earlier ones, the rest above
    assert drift.drift(summaries, spark.createDataFrame([], schema), f"{scratch_dir}/none").count() == 0


def test_a_load_is_summarised_where_its_records_are(spark):
    records = spark.read.parquet(f"{data_folder('sf0.001')}/indicator_values.parquet")
    plan = drift.load_summaries(drift.loaded_values(records))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
