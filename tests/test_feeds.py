import pytest

from aurum.plans import feeds, valuation
from aurum.streaming import changes
from tests.conftest import assert_matches_sql, data_folder

CASES = [
    (feeds.spot_quote_parse, feeds.SPOT_QUOTE_PARSE_SQL),
    (feeds.price_history_append, feeds.PRICE_HISTORY_APPEND_SQL),
    (feeds.gold_price_by_year, feeds.GOLD_PRICE_BY_YEAR_SQL),
    (feeds.price_table_audit, feeds.PRICE_TABLE_AUDIT_SQL),
    (feeds.gold_price_trend, feeds.GOLD_PRICE_TREND_SQL),
    (feeds.parse_indicator_pages, feeds.PARSE_INDICATOR_PAGES_SQL),
    (feeds.page_status_report, feeds.PAGE_STATUS_REPORT_SQL),
    (feeds.page_completeness, feeds.PAGE_COMPLETENESS_SQL),
    (feeds.failed_fetch_fallbacks, feeds.FAILED_FETCH_FALLBACKS_SQL),
    (valuation.gold_value_at_landing, valuation.GOLD_VALUE_AT_LANDING_SQL),
    (changes.yoy_change_stream, changes.YOY_CHANGE_STREAM_SQL),
    (feeds.fx_from_pages, feeds.FX_FROM_PAGES_SQL),
    (feeds.indicator_records_upsert, feeds.INDICATOR_RECORDS_UPSERT_SQL),
    (feeds.wage_csv_typed, feeds.WAGE_CSV_TYPED_SQL),
    (feeds.wage_lines_quarantine, feeds.WAGE_LINES_QUARANTINE_SQL),
    (feeds.landed_record_repeats, feeds.LANDED_RECORD_REPEATS_SQL),
    (feeds.last_value_per_area, feeds.LAST_VALUE_PER_AREA_SQL),
    (feeds.values_as_of, feeds.VALUES_AS_OF_SQL),
    (feeds.revision_report, feeds.REVISION_REPORT_SQL),
    (feeds.late_loads, feeds.LATE_LOADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_duckdb_sql(spark, job, sql, folder):
    base = data_folder(folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-7)
