"""Orderings that decide which of several readings of one hour wins.

Winners are picked with ``max(struct(...))`` inside a ``groupBy`` instead of a
ranking window: the aggregate is combined map-side before the shuffle, so a
series or hour with very many candidate rows never lands whole in one task.
Struct comparison is field by field, so each ordering lists its keys in
priority order and ends with the payload.  Missing values sort lowest through
an explicit ``has_value`` flag rather than relying on NULL ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourly_archive.model import TIER_RANK


def tier_rank(tier: Column) -> Column:
    """3 for F, 2 for P, 1 for RT, 0 otherwise."""
    rank = F.lit(0)
    for code, value in TIER_RANK.items():
        rank = F.when(tier == code, F.lit(value)).otherwise(rank)
    return rank


def has_value(value: Column) -> Column:
    return value.isNotNull().cast("int")


def newest_load_key(fetched_at="fetched_at", tier="tier", value="value", page_id=None) -> Column:
    """Newest load wins: latest fetched_at, higher tier, greater value (NULL
    lowest), then greater page id when given.  The payload fields follow."""
    fetched_at, tier, value = F.col(fetched_at), F.col(tier), F.col(value)
    fields = [
        fetched_at.alias("k_fetched_at"),
        tier_rank(tier).alias("k_rank"),
        has_value(value).alias("k_has_value"),
        F.coalesce(value, F.lit(0)).alias("k_value"),
    ]
    if page_id is not None:
        fields.append(F.col(page_id).alias("k_page_id"))
    fields += [value.alias("value"), tier.alias("tier"), fetched_at.alias("fetched_at")]
    if page_id is not None:
        fields.append(F.col(page_id).alias("page_id"))
    return F.struct(*fields)


def best_tier_key(tier="tier", value="value") -> Column:
    """Best tier wins, then greater value with NULL lowest (stored imports)."""
    tier, value = F.col(tier), F.col(value)
    return F.struct(
        tier_rank(tier).alias("k_rank"),
        has_value(value).alias("k_has_value"),
        F.coalesce(value, F.lit(0)).alias("k_value"),
        value.alias("value"),
        tier.alias("tier"),
    )
