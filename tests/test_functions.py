from aurum.functions import area_key, area_prefix, currency_of_unit, is_year_text, parse_decimal, slug


def test_column_helpers_on_odd_text(spark):
    rows = [(" 1.5e3 ", " xab ", "XAB_R01", "QAB_PPP", "2024", "St. Foo, Bar-Baz"),
            ("NaN", "", "  ", "USD", "24", "İz Ven"),
            ("", None, None, None, "2024\n", "A  B"),
            ("1,000", "x", "X_Y_Z", "Q", "abcd", "ÉLAR")]
    df = spark.createDataFrame(rows, "v string, a string, r string, u string, y string, n string")
    out = df.select(
        parse_decimal("v").alias("v"), area_key("a").alias("a"), area_prefix("r").alias("r"),
        currency_of_unit("u").alias("u"), is_year_text("y").alias("y"), slug("n").alias("n"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (1500.0, "XAB", "XAB", "QAB", True, "st._foo,_bar-baz"),
        (None, None, None, "USD", False, "i̇z_ven"),
        (None, None, None, None, False, "a__b"),
        (None, "X", "X", "Q", False, "élar"),
    ]
