"""Scalar column expressions (line totals, exact rounding, labels, date keys)."""

from starmart.functions.scalar import (
    blank_to_null,
    date_parts,
    date_to_key,
    fill_null,
    format_measure,
    key_to_date,
    line_total,
    month_label,
    parse_date,
    ratio,
    round_half_up_ratio,
    shift_years_back,
    year_month_label,
)

__all__ = [
    "blank_to_null",
    "date_parts",
    "date_to_key",
    "fill_null",
    "format_measure",
    "key_to_date",
    "line_total",
    "month_label",
    "parse_date",
    "ratio",
    "round_half_up_ratio",
    "shift_years_back",
    "year_month_label",
]
