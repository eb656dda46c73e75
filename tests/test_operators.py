"""Hand-worked cases on small made-up rows, including odd ones (NULLs, blanks, zeros, gaps)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aurum.operators import fx, gold, history, prices, records

T0 = dt.datetime(2025, 1, 1)
REC = (
    "load_id bigint, pos int, indicator struct<id:string,value:string>, country struct<id:string,value:string>, "
    "countryiso3code string, date string, value double, loaded_at timestamp"
)


def rec(load_id, pos, code, area, date, value, hours=0):
    return (load_id, pos, (code, code), ("X", f"name {area}"), area, date, value, T0 + dt.timedelta(hours=hours))


@pytest.fixture
def areas(spark):
    return spark.createDataFrame(
        [
            ("XAA", "Aaland", "QEU", "economy", True, False),
            ("XBB", "Bebland", "QEU", "economy", True, False),
            ("XCC", "Ceeland", "QCC", "economy", False, True),
            ("XWL", "All reporting areas", None, "aggregate", False, False),
        ],
        "area_code string, area_name string, currency_code string, area_kind string, in_scope boolean, wage_excluded boolean",
    )


def test_shared_currency_takes_last_non_null_rate(spark, areas):
    rows = [
        rec(1, 0, "FX.LCU.USD.AVG", "XAA", "2024", 0.9),
        rec(1, 1, "FX.LCU.USD.AVG", " xbb ", "2024", 0.92),
        rec(1, 2, "FX.LCU.USD.AVG", "XAA", "2024", None),
        rec(1, 3, "FX.LCU.USD.AVG", "XWL", "2024", None),
        rec(1, 4, "FX.LCU.USD.AVG", "", "2024", 5.0),
    ]
    df = spark.createDataFrame(rows, REC)
    best = {r["currency"]: r["rate"] for r in fx.exchange_rates(df, areas).collect()}
    last = {r["currency"]: r["rate"] for r in fx.exchange_rates(df, areas, last_non_null=False).collect()}
    assert best == {"QEU": 0.92}
    assert last == {"QEU": None}


def test_latest_load_wins_and_null_values_count(spark):
    rows = [
        rec(1, 0, "EC.GDP.PPP.USD", "XAA", "2023", 100.0, hours=0),
        rec(2, 0, "EC.GDP.PPP.USD", "XAA", "2023", 125000.0, hours=5),
        rec(2, 1, "EC.GDP.PPP.USD", "XAA", "2024", 128000.0, hours=5),
        rec(3, 0, "EC.GDP.PPP.USD", "XBB", "2024", None, hours=1),
        rec(3, 1, "EC.GDP.PPP.USD", "XBB", "2023", 0.0, hours=1),
        rec(3, 2, "EC.GDP.PPP.USD", "XCC", "2022", 50.0, hours=1),
        rec(3, 3, "EC.GDP.PPP.USD", "XCC", "2024", 60.0, hours=1),
        rec(3, 4, "EC.GDP.PPP.USD", "XCC", "24", 70.0, hours=1),
    ]
    pair = records.year_pair(spark.createDataFrame(rows, REC), 2024)
    got = {r["area"]: (r["value"], r["previous_value"]) for r in pair.collect()}
    # XBB's previous value is 0 and its latest is NULL; XCC has a gap year, so no previous value.
    assert got == {"XAA": (128000.0, 125000.0), "XBB": (None, 0.0), "XCC": (60.0, None)}


def _prices(spark):
    # Round, made-up prices: 2023 is 1600 per ounce and 50000 per kg; 2024 is 2000 and 64000.
    rows = [(1, 2023, 1600.0, 50000.0), (2, 2024, 2000.0, 64000.0), (3, 2024, 9999.0, None), (4, 2022, 2000.0, None)]
    return prices.yearly_prices(spark.createDataFrame(rows, "row_id bigint, year int, usd_per_troy_ounce double, usd_per_kg double"))


def test_first_inserted_price_wins_and_kg_is_derived_only_when_missing(spark):
    p = {r["year"]: (r["usd_per_troy_ounce"], r["usd_per_kg"], r["duplicates"]) for r in _prices(spark).collect()}
    assert p[2024] == (2000.0, 64000.0, 2)
    assert p[2022][1] == pytest.approx(64301.493, rel=1e-6)


def test_gdp_and_current_account_in_gold(spark):
    silver = spark.createDataFrame(
        [("XAA", "Aaland", 128000.0, 125000.0), ("XBB", "Bebland", -128000.0, -100000.0), ("XCC", "Ceeland", 5.0, 0.0)],
        "country_iso3_code string, country_region string, latest_value double, previous_value double",
    )
    out = {r[0]: r for r in gold.indicator_in_gold(silver, _prices(spark), 2024, "gdp_ppp").collect()}
    a = out["XAA"]
    assert a["percentage_change_in_dollars"] == pytest.approx(2.4)
    assert (a["gdp_ppp_gold"], a["previous_gdp_ppp_gold"]) == (pytest.approx(2.0), pytest.approx(2.5))
    assert (a["gdp_ppp_gold_t_oz"], a["previous_gdp_ppp_gold_t_oz"]) == (pytest.approx(64.0), pytest.approx(78.125))
    assert a["percentage_change_in_gold"] == pytest.approx(-20.0)
    b = out["XBB"]
    assert b["percentage_change_in_dollars"] == pytest.approx(28.0)
    assert b["percentage_change_in_gold"] == pytest.approx(0.0, abs=1e-9)
    c = out["XCC"]
    assert c["percentage_change_in_dollars"] is None and c["percentage_change_in_gold"] is None


def test_minimum_wage_in_gold_and_the_original_form(spark):
    silver = spark.createDataFrame(
        [("XAA_X", 25600.0, 0.8, 15000.0, 0.75), ("XCC", 1.0, 1.0, 1.0, 1.0), ("XAA", 10.0, 0.0, 10.0, 1.0)],
        "REF_AREA string, OBS_VALUE double, EXCHANGE_RATE double, PREVIOUS_YEAR_OBS_VALUE double, PREVIOUS_YEAR_EXCHANGE_RATE double",
    )
    scope = spark.createDataFrame([("XAA", "Aaland")], "area_code string, area_name string")
    out = {r[0]: r for r in gold.wage_in_gold(silver, scope, _prices(spark), 2024, "minimum_wage").collect()}
    assert set(out) == {"XAA_X", "XAA"}
    r = out["XAA_X"]
    assert r["minimum_wage_dollars"] == pytest.approx(32000.0)
    assert r["minimum_wage_gold"] == pytest.approx(0.5)
    assert r["percentage_change_from_past_year"] == pytest.approx(25.0)
    assert out["XAA"]["minimum_wage_dollars"] is None
    local = gold.wage_in_gold(silver, scope, _prices(spark), 2024, "minimum_wage", local_amount=True)
    assert {r[0]: r[1] for r in local.collect()}["XAA_X"] == 25600.0


HIST = (
    "country_iso3_code string, country_name string, year int, minimum_wage double, average_wage double, "
    "gdp_ppp_dollars double, gdp_ppp_per_capita_dollars double, current_account_balance_dollars double"
)


def test_merge_prefers_new_rows_and_is_idempotent(spark):
    old = spark.createDataFrame(
        [
            ("XAA", "aaland", 2024, 1.0, 2.0, 3.0, 4.0, 5.0),
            ("XAA", "aaland", 2023, 1.0, None, 3.0, 4.0, 5.0),
            ("XAA", "aaland", 2023, 1.0, 2.0, None, 4.0, 5.0),
            ("XAA", "aaland", 2023, 1.0, 2.0, None, 4.0, 5.0),
        ],
        HIST,
    )
    new = spark.createDataFrame([("XAA", "aaland", 2024, 9.0, None, None, None, None)], HIST)
    merged = history.merge(old, new)
    got = {r["year"]: tuple(r)[3:] for r in merged.collect()}
    assert got == {2024: (9.0, None, None, None, None), 2023: (1.0, 2.0, None, 4.0, 5.0)}
    again = history.merge(merged, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    report = history.quality_report(merged).first()
    assert (report["passed"], report["failed"]) == (0, 2)


def test_gap_years_inside_span_only(spark):
    rows = [("XAA", "a", y, None, None, None, None, None) for y in (2018, 2020, 2020, 2023)]
    gaps = history.gap_years(spark.createDataFrame(rows, HIST))
    assert sorted(r["year"] for r in gaps.collect()) == [2019, 2021, 2022]


def test_missing_price_fails_before_anything_runs(spark):
    with pytest.raises(gold.MissingPriceError):
        gold.require_prices(_prices(spark), [2021, 2022])
    gold.require_prices(_prices(spark), [2023, 2024])


WAGE = (
    "file_id bigint, line_no int, fetched_at timestamp, REF_AREA string, MEASURE string, UNIT_MEASURE string, "
    "SEX string, PAY_PERIOD string, PRICE_BASE string, TIME_PERIOD string, OBS_VALUE string, OBS_STATUS string"
)


def test_wage_pairs_multiply_and_blank_areas_never_pair(spark):
    from aurum.operators import wages

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    lines = [
        # Two 2024 lines and two 2023 lines for one area give four pairs.
        (1, 2, t1, "XAA", "EARN_MIN_CUR", "QAA", "F", "A", "V", "2024", "25600", "A"),
        (1, 3, t1, "XAA", "EARN_MIN_CUR", "QAA_PPP", "M", "A", "V", "2024", " 2.56E4 ", "A"),
        (2, 2, t1, "XAA", "EARN_MIN_CUR", "QAA", "F", "A", "V", "2023", "15000", "A"),
        (2, 3, t1, "XAA", "EARN_MIN_CUR", "QAA", "M", "A", "V", "2023", "NaN", "A"),
        # Blank areas in both years: kept once each, never paired.
        (1, 4, t1, " ", "EARN_MIN_CUR", "QAA", "_T", "A", "V", "2024", "1", "A"),
        (2, 4, t1, " ", "EARN_MIN_CUR", "QAA", "_T", "A", "V", "2023", "1", "A"),
        # Monthly and constant-price lines are not annual current wages.
        (1, 5, t1, "XAA", "EARN_MIN_CUR", "QAA", "_T", "M", "V", "2024", "9", "A"),
        (1, 6, t1, "XAA", "EARN_MIN_CUR", "QAA", "_T", "A", "Q", "2024", "9", "A"),
        # An older fetch of the 2024 file is superseded by file 1.
        (3, 2, dt.datetime(2024, 1, 1), "XAA", "EARN_MIN_CUR", "QAA", "F", "A", "V", "2024", "1", "A"),
        # A later fetch of 2023 for another dataset does not affect this one.
        (4, 2, t2, "XAA", "EARN_AVG_AN", "QAA", "F", "A", "V", "2023", "7", "A"),
    ]
    rows = spark.createDataFrame(lines, WAGE)
    rates = spark.createDataFrame([("QAA", 2024, 0.8), ("QAA", 2023, 0.75)], "currency string, year int, rate double")
    out = wages.wages_with_fx(rows, rates, "EARN_MIN_CUR", 2024).collect()
    xaa = [r for r in out if r["REF_AREA"] == "XAA"]
    assert len(xaa) == 4
    pairs = sorted((r["OBS_VALUE"], r["PREVIOUS_YEAR_OBS_VALUE"] or -1.0) for r in xaa)
    # The 2023 NaN line pairs with a NULL previous value (written -1 here for sorting).
    assert pairs == [(25600.0, -1.0), (25600.0, -1.0), (25600.0, 15000.0), (25600.0, 15000.0)]
    assert all(r["EXCHANGE_RATE"] == 0.8 and r["PREVIOUS_YEAR_EXCHANGE_RATE"] == 0.75 for r in xaa)
    blank = [r for r in out if r["REF_AREA"] == " "]
    assert len(blank) == 1 and blank[0]["PREVIOUS_YEAR_OBS_VALUE"] is None


def test_price_audit_labels_each_year(spark):
    # Made-up price rows: 2019 fine, 2020 missing, 2021 twice, 2022 without kg, 2023 with the wrong factor.
    rows = [
        (1, 2019, 1000.0, 32150.7466),
        (2, 2021, 1000.0, 32150.7466),
        (3, 2021, 1001.0, 32182.9),
        (4, 2022, 1000.0, None),
        (5, 2023, 1000.0, 31103.5),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, year int, usd_per_troy_ounce double, usd_per_kg double")
    got = {r["year"]: (r["rows"], r["issue"]) for r in prices.price_audit(df).collect()}
    assert got == {
        2019: (1, "ok"), 2020: (0, "missing"), 2021: (2, "repeated"), 2022: (1, "no_kg"), 2023: (1, "kg_factor"),
    }


def test_price_trend_recovers_a_known_growth_rate(spark):
    # Made-up prices growing exactly 5% a year.
    rows = [(i, 2000 + i, 100.0 * 1.05**i, None) for i in range(10)]
    df = spark.createDataFrame(rows, "row_id bigint, year int, usd_per_troy_ounce double, usd_per_kg double")
    r = prices.price_trend(prices.yearly_prices(df)).first()
    assert r["points"] == 10
    assert r["annual_growth_pct"] == pytest.approx(5.0, rel=1e-9)
    assert r["r2"] == pytest.approx(1.0, rel=1e-9)


def test_area_slice_takes_regional_entities_exactly(spark):
    rows = [(c, "x", 2024, None, None, None, None, None) for c in ("XAA", "XAA_R1", "XAA_R1", "XAAB", "xaa", "XA")]
    got = sorted(r["country_iso3_code"] for r in history.area_slice(spark.createDataFrame(rows, HIST), "XAA").collect())
    assert got == ["XAA", "XAA_R1", "XAA_R1"]


def test_rate_conflicts_flag_spread_above_half_a_percent(spark, areas):
    rows = [
        rec(1, 0, "FX.LCU.USD.AVG", "XAA", "2024", 0.90),
        rec(1, 1, "FX.LCU.USD.AVG", "XBB", "2024", 0.91),
        rec(1, 2, "FX.LCU.USD.AVG", "XAA", "2023", 0.90),
        rec(1, 3, "FX.LCU.USD.AVG", "XBB", "2023", 0.9004),
        rec(2, 0, "FX.LCU.USD.AVG", "XBB", "2022", 0.5, hours=1),
        rec(1, 4, "FX.LCU.USD.AVG", "XBB", "2022", 0.9),
        rec(1, 5, "FX.LCU.USD.AVG", "XAA", "2022", 0.9),
    ]
    got = {(r["currency"], r["year"]): r["spread_pct"] for r in fx.rate_conflicts(spark.createDataFrame(rows, REC), areas).collect()}
    assert set(got) == {("QEU", 2024), ("QEU", 2022)}
    assert got[("QEU", 2024)] == pytest.approx(1.1111111, rel=1e-6)


def test_dedup_counts_copies_and_keeps_the_greatest_tuple(spark):
    rows = [
        ("XAA", "aaland", 2020, 1.0, 2.0, None, 4.0, 5.0),
        ("XAA", "aaland", 2020, 1.0, 2.0, None, 4.0, 5.0),
        ("XAA", "aaland", 2020, 1.0, 2.0, 0.5, None, None),
        ("XAA", "aaland", 2021, None, None, None, None, None),
    ]
    out = {r["year"]: r for r in history.dedup(spark.createDataFrame(rows, HIST), with_copies=True).collect()}
    assert out[2020]["copies"] == 3 and out[2020]["gdp_ppp_dollars"] == 0.5
    assert out[2021]["copies"] == 1 and out[2021]["minimum_wage"] is None
