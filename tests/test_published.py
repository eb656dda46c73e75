import pytest

from aurum.operators.gold import MissingPriceError
from aurum.plans import published
from tests.conftest import assert_matches_sql, data_folder

CASES = [
    (published.gdp_ppp_in_gold, published.GDP_PPP_IN_GOLD_SQL),
    (published.gdp_per_capita_in_gold, published.GDP_PER_CAPITA_IN_GOLD_SQL),
    (published.current_account_in_gold, published.CURRENT_ACCOUNT_IN_GOLD_SQL),
    (published.minimum_wage_in_gold, published.MINIMUM_WAGE_IN_GOLD_SQL),
    (published.average_wage_in_gold, published.AVERAGE_WAGE_IN_GOLD_SQL),
    (published.minimum_wage_in_gold_compat, published.MINIMUM_WAGE_IN_GOLD_COMPAT_SQL),
    (published.merged_history, published.COUNTRY_HISTORY_MERGE_SQL),
    (published.country_history_in_gold, published.COUNTRY_HISTORY_IN_GOLD_SQL),
    (published.gold_restated_panel, published.GOLD_RESTATED_PANEL_SQL),
    (published.top_areas_by_gdp_gold, published.TOP_AREAS_BY_GDP_GOLD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_published_matches_duckdb_sql(spark, job, sql, folder):
    base = data_folder(folder)
    assert_matches_sql(job(spark, base), sql, base)


def test_snapshot_without_price_fails_before_writing(spark):
    with pytest.raises(MissingPriceError):
        published.gdp_ppp_in_gold(spark, data_folder("sf0.001"), year=1980)


def test_published_column_names(spark):
    df = published.gdp_per_capita_in_gold(spark, data_folder("sf0.001"))
    assert df.columns == [
        "country_iso3_code",
        "country_region",
        "latest_gdp_ppp_per_capita_dollars",
        "previous_gdp_ppp_capita_dollars",
        "percentage_change_in_dollars",
        "gdp_ppp_per_capita_gold",
        "gdp_ppp_capita_gold_t_oz",
        "previous_gdp_ppp_per_capita_gold",
        "previous_gdp_ppp_per_capita_gold_t_oz",
        "percentage_change_in_gold",
    ]
