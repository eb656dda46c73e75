"""Single offending rows, made up for the tests."""

from pyspark.sql import functions as F

from aurum.operators.prices import price_audit
from aurum.plans import published, snapshots
from aurum.operators import history
from aurum.operators.dims import in_scope_areas
from aurum.sources.spot import parse_quotes
from aurum.sources.tables import read_table
from tests.conftest import assert_rows_match, data_folder


def test_a_price_counts_beside_an_error_field(spark):
    bodies = ['{"error": null, "prev_close_price": 2000.5}', '{"error": "x"}', '{"price": 1}', "<html>"]
    quotes = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "quote_id long, body string")
    quotes = quotes.select("quote_id", F.lit("2024-05-01").cast("timestamp").alias("requested_at"), F.lit(200).alias("http_status"), "body")
    found = [(r.status, r.usd_per_troy_ounce) for r in parse_quotes(quotes).orderBy("quote_id").collect()]
    assert found == [("ok", 2000.5), ("bad", None), ("no_price", None), ("bad", None)]


def test_price_audit_accepts_a_zero_ounce_price(spark):
    prices = spark.createDataFrame([(2020, 0.0, 5.0)], "year int, usd_per_troy_ounce double, usd_per_kg double")
    assert [r.issue for r in price_audit(prices).collect()] == ["kg_factor"]


def test_merge_with_one_row_per_area_equals_the_merge_of_all_rows(spark):
    for name in ("sf0.001", "odd"):
        folder = data_folder(name)
        rows = history.new_year_rows(snapshots.economic_panel(spark, folder), in_scope_areas(read_table(spark, folder, "areas")))
        expected = history.merge(read_table(spark, folder, "history_rows"), rows)
        assert_rows_match([tuple(r) for r in published.merged_history(spark, folder).collect()], [tuple(r) for r in expected.collect()])
