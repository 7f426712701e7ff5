"""Version ordering of encounter rows.

An encounter's current version is its row with the greatest ``updated_at``.
Stamps can tie, so the remaining columns break the tie in schema order, each
compared descending with null lowest. Exact repeats then compare equal and
either copy may win, which is harmless because they are identical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.schema import TIE_COLUMNS, VERSION_COLUMN


def newest_first(version: str = VERSION_COLUMN, ties=TIE_COLUMNS) -> list[Column]:
    """Sort order placing the current version first (null lowest everywhere)."""
    return [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in ties]


def version_struct(version: str = VERSION_COLUMN, ties=TIE_COLUMNS) -> Column:
    """Struct whose natural ordering is the version order.

    Spark orders structs field by field with null lowest, so ``max`` of this
    struct is the current version and ``min`` the first one.
    """
    return F.struct(*[F.col(c) for c in (version, *ties)])
