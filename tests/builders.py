"""Small inputs built by the tests themselves (all ids, codes and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carepulse.schema import CORRECTION_SCHEMA, FEED_SCHEMA, RAW_SCHEMA, VISIT_SUMMARY_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def raw(spark, rows):
    """rows: (id, patient, facility, date text, code, cost, stamp text)"""
    data = [
        (
            r[0],
            r[1],
            r[2],
            None if r[3] is None else d(r[3]),
            r[4],
            None if r[5] is None else Decimal(str(r[5])).quantize(Decimal("0.01")),
            None if r[6] is None else ts(r[6]),
        )
        for r in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def corrections(spark, rows):
    """rows: raw row fields then batch_no."""
    base = raw(spark, [r[:7] for r in rows]).collect()
    data = [tuple(b) + (r[7],) for b, r in zip(base, rows)]
    return spark.createDataFrame(data, CORRECTION_SCHEMA)


def summaries(spark, rows):
    """rows: (patient, facility, month, encounters, cost, diagnoses)"""
    data = [(r[0], r[1], r[2], r[3], None if r[4] is None else float(r[4]), r[5]) for r in rows]
    return spark.createDataFrame(data, VISIT_SUMMARY_SCHEMA)


def feed(spark, rows):
    """rows: (record_id, id, patient, facility, date, code, cost, stamp, file, line)"""
    return spark.createDataFrame(rows, FEED_SCHEMA)


# Eleven clinics' totals for one month. Sorted, the counts are 1 to 9, 20 and 30, so the 99th percentile lies nine
# tenths of the way from 20 to 30, and the 80th is 9. "both" fails either rule, "loss" only that on costs.
CLINIC_TOTALS = [
    *[(f"calm-{n}", "north", "2024-06", n, 10 * n, 1) for n in (1, 2, 3, 5, 6, 7, 8, 9)],
    ("loss", "south", "2024-06", 4, -12.5, 2),
    ("busy", "south", "2024-06", 20, 640, 6),
    ("both", "west", "2024-06", 30, -75, 9),
]
