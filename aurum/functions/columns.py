"""Column expressions used across the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams in one troy ounce; a kilogram price is ounce price * 1000 / GRAMS_PER_TROY_OUNCE.
GRAMS_PER_TROY_OUNCE = 31.1034768
# The factor the original job multiplied ounce prices by to get kilogram prices.
LEGACY_KG_FACTOR = 31.1035

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A year written as four digits.
_YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The text itself, or NULL when it is NULL or only spaces."""
    c = _col(c)
    return F.when(F.length(F.trim(c)) > 0, c)


def area_key(c: Column | str) -> Column:
    """Area code as a join key: trimmed, upper-cased, NULL when blank."""
    k = F.upper(F.trim(_col(c)))
    return F.when(F.length(k) > 0, k)


def area_prefix(c: Column | str) -> Column:
    """Area code before its first '_' (regional suffixes dropped); NULL for NULL or blank."""
    c = _col(c)
    return F.when(F.length(F.trim(c)) > 0, F.substring_index(c, "_", 1))


def currency_of_unit(c: Column | str) -> Column:
    """Currency of a wage unit such as ``QAB_PPP``: the text before the first '_'."""
    return F.substring_index(_col(c), "_", 1)


def is_year_text(c: Column | str) -> Column:
    """True when the text is a four-digit year."""
    return F.coalesce(_col(c).rlike(_YEAR_PATTERN), F.lit(False))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a decimal number; empty, NaN or unreadable text gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(_col(num), _col(den))


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """Change in percent as ``(cur - prev) / prev * 100``; the sign follows ``prev``."""
    cur, prev = _col(cur), _col(prev)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def ratio_change(cur: Column | str, prev: Column | str) -> Column:
    """Change in percent as ``(cur / prev - 1) * 100``, the form used for gold amounts."""
    return (F.try_divide(_col(cur), _col(prev)) - F.lit(1.0)) * F.lit(100.0)


def kg_price_from_ounce(oz: Column | str) -> Column:
    """Kilogram price from a troy-ounce price."""
    return _col(oz) * F.lit(1000.0) / F.lit(GRAMS_PER_TROY_OUNCE)


def legacy_kg_price_from_ounce(oz: Column | str) -> Column:
    """Kilogram price as the original job computed it (3.37% too high)."""
    return _col(oz) * F.lit(LEGACY_KG_FACTOR)


def slug(c: Column | str) -> Column:
    """Table-name slug of a display name: lower-cased, each space replaced by '_'."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))


def utc_year(c: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(_col(c), F.current_timezone()))
