"""Area dimension: display names, slugs, currencies and publication flags.

The area table has one row per reporting area (a few hundred at most: the world's economies
and their aggregates), so joins against it are broadcast hash joins by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import slug


def area_dim(areas: DataFrame) -> DataFrame:
    """Areas with their slug: area_code, area_name, slug, currency_code, area_kind, in_scope, wage_excluded."""
    return areas.select(
        "area_code",
        "area_name",
        slug("area_name").alias("slug"),
        "currency_code",
        "area_kind",
        "in_scope",
        "wage_excluded",
    )


def bounded(dim: DataFrame) -> DataFrame:
    """Mark a dimension whose size is bounded by construction for a broadcast join.

    Used only for the area table (one row per area), the yearly price table (one row per
    calendar year) and the exchange-rate table (one row per currency and year). Anything
    whose size grows with the landed data is left to adaptive execution, which broadcasts
    a side only after measuring it and keeps a shuffle join otherwise.
    """
    return F.broadcast(dim)


def in_scope_areas(areas: DataFrame) -> DataFrame:
    """Published areas: area_code, area_name, slug."""
    return area_dim(areas).where(F.col("in_scope")).select("area_code", "area_name", "slug")


def currency_areas(areas: DataFrame) -> DataFrame:
    """Areas that carry a currency: area_code, currency."""
    return areas.where(F.col("currency_code").isNotNull()).select(
        "area_code", F.col("currency_code").alias("currency")
    )
