"""Properties that hold for any input: partitioning, rule splits, merge idempotence, constant prices."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aurum.operators import gold, history, prices, records
from aurum.plans import published, snapshots
from aurum.sources.tables import Inputs
from tests.conftest import assert_rows_match, data_folder

HIST = (
    "country_iso3_code string, country_name string, year int, minimum_wage double, average_wage double, "
    "gdp_ppp_dollars double, gdp_ppp_per_capita_dollars double, current_account_balance_dollars double"
)


def test_current_values_ignore_partitioning(spark):
    iv = Inputs(spark, data_folder("odd")).indicator_values()
    a = records.current_values(iv, carry=("value", "country_name"))
    b = records.current_values(iv.repartition(7, F.rand(3)), carry=("value", "country_name"))
    cols = ["indicator", "area", "year", "value", "country_name"]
    assert_rows_match([tuple(r) for r in a.select(cols).collect()], [tuple(r) for r in b.select(cols).collect()])


def test_merging_twice_changes_nothing_on_landed_data(spark):
    base = data_folder("odd")
    inp = Inputs(spark, base)
    from aurum.operators.dims import in_scope_areas

    new_rows = history.new_year_rows(snapshots.economic_panel(spark, base), in_scope_areas(inp.areas()))
    once = published.merged_history(spark, base)
    twice = history.merge(once, new_rows)
    assert_rows_match([tuple(r) for r in once.collect()], [tuple(r) for r in twice.select(*once.columns).collect()])


def test_constant_price_keeps_gold_change_equal_to_dollar_change(spark):
    base = data_folder("sf0.001")
    silver = snapshots.indicator_silver(spark, base).where(F.col("indicator") == "EC.GDP.PPP.USD")
    flat = prices.yearly_prices(
        spark.createDataFrame([(1, 2023, 2000.0, None), (2, 2024, 2000.0, None)],
                              "row_id bigint, year int, usd_per_troy_ounce double, usd_per_kg double")
    )
    out = gold.indicator_in_gold(silver, flat, 2024, "gdp_ppp").collect()
    assert out
    for r in out:
        if r["percentage_change_in_dollars"] is not None:
            assert abs(r["percentage_change_in_gold"] - r["percentage_change_in_dollars"]) <= 1e-6 * max(
                1.0, abs(r["percentage_change_in_dollars"])
            )


metric = st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 1.0, 2.5, 1e9]))
row = st.tuples(st.sampled_from(["XAA", "XAB", "XAA_R1"]), st.sampled_from([2022, 2023, 2024]), metric, metric, metric)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12), st.lists(row, max_size=6))
def test_merge_is_idempotent_and_keyed(spark, old_rows, new_rows):
    def frame(rows):
        return spark.createDataFrame(
            [(c, c.lower(), y, a, b, c2, 1.0, 2.0) for c, y, a, b, c2 in rows], HIST
        )

    old, new = frame(old_rows), frame(new_rows)
    merged = history.merge(old, new)
    keys = {(c, y) for c, y, *_ in old_rows + new_rows}
    got = merged.collect()
    assert {(r["country_iso3_code"], r["year"]) for r in got} == keys and len(got) == len(keys)
    again = history.merge(merged, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))
    # A key that has a new row takes a new row's values.
    new_keys = {(c, y) for c, y, *_ in new_rows}
    for r in got:
        if (r["country_iso3_code"], r["year"]) in new_keys:
            assert (r["country_iso3_code"], r["year"], r["minimum_wage"], r["average_wage"], r["gdp_ppp_dollars"]) in {
                (c, y, a, b, c2) for c, y, a, b, c2 in new_rows
            }


def test_vintage_keys_never_disappear_as_time_moves_on(spark):
    from aurum.plans import feeds

    base = data_folder("odd")
    keys = ["indicator", "area", "year"]
    early = feeds.values_as_of(spark, base, "2024-06-01 00:00:00+00:00").select(*keys)
    late = feeds.values_as_of(spark, base, "2025-09-01 00:00:00+00:00").select(*keys)
    assert early.count() > 0
    assert early.join(late, keys, "left_anti").count() == 0
    everything = records.current_values(Inputs(spark, base).indicator_values()).select(*keys)
    assert late.join(everything, keys, "left_anti").count() == 0
