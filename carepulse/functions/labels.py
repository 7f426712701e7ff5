"""Text expressions: month labels, rule labels and printed amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason written for a summary row whose total cost is below zero.
NEGATIVE_COST_LABEL = "negative_cost"
# Reason for a count above the percentile threshold: threshold and percentile
# are both printed as whole numbers.
HIGH_COUNT_LABEL_FORMAT = "high_encounter_count (>%d, p%d)"
# Separator between merged reasons.
REASON_SEPARATOR = "; "


def month_label(date_col) -> Column:
    """``YYYY-MM`` of a date; null stays null."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def half_even_whole(value: Column) -> Column:
    """Round to a whole number, ties to even, as a long."""
    return F.bround(value, 0).cast("long")


def high_count_label(threshold: Column, percentile: Column) -> Column:
    """``high_encounter_count (>T, pP)`` with T and P rounded half to even."""
    return F.format_string(
        HIGH_COUNT_LABEL_FORMAT,
        half_even_whole(threshold),
        half_even_whole(percentile * F.lit(100.0)),
    )


def nan_to_null(col) -> Column:
    """Turn NaN into null so that it drops out of sums, means and extremes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def money_text(value: Column) -> Column:
    """Two decimals with thousands separators, ``nan`` for null.

    The double is rounded half to even from its exact binary value, so 2.675
    (stored just below) prints 2.67.
    """
    return F.coalesce(F.format_number(value.cast("double"), 2), F.lit("nan"))


def count_text(value: Column) -> Column:
    """Whole number with thousands separators."""
    return F.format_number(value.cast("long"), 0)


def first_token(reason: Column, separator: str = ";") -> Column:
    """Text before the first separator, surrounding blanks removed."""
    return F.trim(F.substring_index(reason, separator, 1))
