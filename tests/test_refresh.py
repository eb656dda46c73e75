import os

import pytest
from pyspark.sql import functions as F

from aurum.operators.gold import MissingPriceError
from aurum.plans import published, refresh
from tests.conftest import assert_matches_sql, data_folder


def test_yearly_run_resumes_without_rewriting(spark, scratch_dir):
    base = data_folder("sf0.001")
    out = os.path.join(scratch_dir, "run")
    first = refresh.yearly_refresh(spark, base, out_dir=out, steps=refresh.STEPS[: refresh.STEPS.index("history") + 1])
    assert {r["status"] for r in first.collect()} == {"written", "warning"}
    prices_before = spark.read.parquet(os.path.join(out, "prices")).count()
    second = {(r["output"], r["status"]) for r in refresh.yearly_refresh(spark, base, out_dir=out).collect()}
    assert ("prices", "kept") in second and ("history", "kept") in second
    assert ("gold/gdp_ppp", "written") in second and ("gold/per_area", "written") in second
    assert spark.read.parquet(os.path.join(out, "prices")).count() == prices_before
    history = spark.read.parquet(os.path.join(out, "history"))
    assert history.count() == history.select("country_iso3_code", "year").distinct().count()
    # A third run writes nothing, and the folder serves no other year.
    third = refresh.yearly_refresh(spark, base, out_dir=out).collect()
    assert {r["status"] for r in third} == {"kept"}
    with pytest.raises(refresh.RunMismatchError):
        refresh.yearly_refresh(spark, base, year=2023, out_dir=out)
    # The next run goes on from this one's history and prices.
    following = os.path.join(scratch_dir, "following")
    refresh.yearly_refresh(spark, base, year=2023, out_dir=following, steps=["prices", "history"], previous=out)
    kept = spark.read.parquet(os.path.join(following, "history")).where("year = 2024")
    assert kept.exceptAll(history.where("year = 2024")).count() == 0 < kept.count() == history.where("year = 2024").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables_count_page_records(spark, folder):
    base = data_folder(folder)
    assert_matches_sql(refresh.refresh_with_fetched_records(spark, base), refresh.REFRESH_WITH_FETCHED_RECORDS_SQL, base, rel=1e-7)


def test_missing_price_stops_the_run_before_it_writes(spark, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    with pytest.raises(MissingPriceError):
        refresh.yearly_refresh(spark, data_folder("sf0.001"), year=1900, out_dir=out)
    assert not os.path.exists(out)


def test_history_rule_is_counted_while_writing(spark, scratch_dir):
    from aurum.operators import history as hist

    base = data_folder("odd")
    report = refresh.yearly_refresh(spark, base, out_dir=os.path.join(scratch_dir, "run"), steps=["history"])
    failed = {r["output"]: r["rows"] for r in report.collect()}["rows failing all_data_exist"]
    merged = spark.read.parquet(os.path.join(scratch_dir, "run", "history"))
    assert failed == merged.where(~hist.all_metrics_present()).count()
    assert spark.table("all_countries_metrics_view").where("year = 2024").count() > 0


def test_publish_to_embedded_database_round_trip(spark):
    base = data_folder("sf0.001")
    report = refresh.publish_to_database(spark, base)
    rows = {r["output"]: r["rows"] for r in report.collect()}
    assert rows["gdp_ppp"] == published.gdp_ppp_in_gold(spark, base).count()
    assert rows["minimum_wage"] == published.minimum_wage_in_gold(spark, base).count()
    assert all(r["error"] is None for r in report.collect())
    assert rows["country_history_data"] == published.country_history_in_gold(spark, base).count()


def test_silver_tables_come_back_from_the_catalog(spark):
    base = data_folder("sf0.001")
    contents = refresh.silver_catalog_tables(spark, base)
    assert {r["quality"] for r in contents.select("quality").distinct().collect()} == {"silver"}
    per_table = {r["table_name"]: r["count"] for r in contents.groupBy("table_name").count().collect()}
    assert per_table["country_history_silver"] == 6 * published.merged_history(spark, base).count()
    assert len(per_table) == 6


def test_price_table_appends_only_missing_years(spark, scratch_dir):
    from aurum.plans import feeds
    from aurum.sinks.prices import append_new_years
    from aurum.sources.spot import parse_quotes
    from aurum.sources.tables import read_table

    base = data_folder("sf0.001")
    path = os.path.join(scratch_dir, "gold_prices")
    read_table(spark, base, "gold_prices").write.parquet(path)
    before = spark.read.parquet(path)
    have = {r["year"] for r in before.select("year").distinct().collect()}
    cand = feeds.quote_candidates(parse_quotes(read_table(spark, base, "spot_quotes")))
    want = {r["year"] for r in cand.collect()} - have
    added = append_new_years(spark, path, cand)
    assert {r["year"] for r in added.collect()} == want
    after = spark.read.parquet(path)
    assert after.count() == before.count() + len(want)
    assert append_new_years(spark, path, cand).count() == 0
    assert spark.read.parquet(path).count() == after.count()


def test_run_lands_configured_feed_first(spark, scratch_dir):
    import json

    # Made-up replies of a two-page feed and of the year before, saved in the folder layout the transport reads.
    replies = os.path.join(scratch_dir, "replies")
    pages = {
        (2024, 1): [("XZ1", 10.0), ("XZ3", 30.0)],
        (2024, 2): [("XZ2", 20.0)],
        (2023, 1): [("XZ3", 15.0)],
    }
    for (year, page), values in pages.items():
        folder = os.path.join(replies, "indicator_code=EC.GDP.PPP.USD", f"request_year={year}", f"page={page}")
        os.makedirs(folder)
        records = [{"countryiso3code": area, "date": str(year), "value": value} for area, value in values]
        with open(os.path.join(folder, "part-0.txt"), "w") as f:
            f.write(json.dumps([{"page": page, "pages": 2 if year == 2024 else 1}, records]) + "\n")
    feed = {"transport": "folder", "base": replies, "requests": [("EC.GDP.PPP.USD", 2024), ("EC.GDP.PPP.USD", 2023)]}
    out = os.path.join(scratch_dir, "run")
    refresh.yearly_refresh(spark, data_folder("sf0.001"), out_dir=out, feed=feed)
    assert spark.read.parquet(os.path.join(out, "landed/indicator_pages")).count() == 3
    recs = spark.read.parquet(os.path.join(out, "records/indicator_values"))
    got = {r["area"]: (r["value"], r["origin"]) for r in recs.where("area LIKE 'XZ%' AND year = 2024").collect()}
    assert got == {"XZ1": (10.0, "page"), "XZ2": (20.0, "page"), "XZ3": (30.0, "page")}
    # Only the area with both years reaches the published table.
    gold = spark.read.parquet(os.path.join(out, "gold/gdp_ppp")).where("country_iso3_code LIKE 'XZ%'").collect()
    assert [(r["country_iso3_code"], r["latest_gdp_ppp_dollars"], r["previous_gdp_ppp_dollars"]) for r in gold] == [("XZ3", 30.0, 15.0)]


def test_later_steps_read_current_values_once_written(spark, scratch_dir):
    from aurum.operators import fx
    from aurum.sources.tables import Inputs

    code, areas = "FX.LCU.USD.AVG", spark.createDataFrame([("AAA", "AAD"), ("BBB", "BBD")], "area_code string, currency_code string")
    rows = [
        (1, 0, code, "AAA", "2023", 2.0), (2, 0, code, "AAA", "2023", None),  # withdrawn, so the value before it counts
        (1, 1, code, "BBB", "2023", 3.0), (2, 1, code, "BBB", "2023", 4.0), (1, 2, code, "BBB", "2024", None),
        (1, 3, "EC.GDP.PPP.USD", "AAA", "2023", 5.0), (2, 3, "EC.GDP.PPP.USD", "AAA", "2023", None),
    ]
    landed = spark.createDataFrame(rows, "load_id long, pos int, id string, countryiso3code string, date string, value double").select(
        "load_id", "pos", F.struct("id", F.lit("name").alias("value")).alias("indicator"),
        F.struct(F.lit("A").alias("id"), F.lit("Area").alias("value")).alias("country"),
        "countryiso3code", "date", "value", F.timestamp_seconds("load_id").alias("loaded_at"),
    )
    run = refresh.Run(spark, data_folder("sf0.001"), os.path.join(scratch_dir, "run"), 2024)
    run.inp = Inputs(spark, run.base_dir, indicator_values=landed, indicator_pages=run.inp.indicator_pages().limit(0))
    run.records()
    merged = run.merged().indicator_values()
    assert merged.inputFiles() and all("/records/indicator_values/" in file for file in merged.inputFiles())
    rates = {tuple(r) for r in fx.exchange_rates(merged, areas).collect()}
    assert rates == {tuple(r) for r in fx.exchange_rates(landed, areas).collect()} == {("AAD", 2023, 2.0), ("BBD", 2023, 4.0)}
    assert [r["value"] for r in merged.where("indicator.id != 'FX.LCU.USD.AVG'").collect()] == [None]
