"""Column-level helpers: time literals and cutoffs, exact ratios, text matching."""

from feedlens.functions.columns import (
    DEFAULT_AS_OF,
    MATCH_COLLATION,
    equals_ignoring_case_accents,
    exact_ratio,
    fold_tag_name,
    month_start,
    months_before,
    normalize_label,
    ntz,
    scaled_round,
    year_month,
)

__all__ = [
    "DEFAULT_AS_OF",
    "MATCH_COLLATION",
    "equals_ignoring_case_accents",
    "exact_ratio",
    "fold_tag_name",
    "month_start",
    "months_before",
    "normalize_label",
    "ntz",
    "scaled_round",
    "year_month",
]
