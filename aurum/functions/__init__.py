"""Column expressions shared by every job: parsing, keys, changes and units."""

from aurum.functions.columns import (
    GRAMS_PER_TROY_OUNCE,
    LEGACY_KG_FACTOR,
    area_key,
    area_prefix,
    blank_to_null,
    currency_of_unit,
    is_year_text,
    kg_price_from_ounce,
    legacy_kg_price_from_ounce,
    parse_decimal,
    pct_change,
    ratio_change,
    safe_div,
    slug,
    utc_year,
)
