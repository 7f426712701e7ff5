"""Typing and validation of landed extract lines.

A landed line carries the seven record fields as raw text. A line is valid
when no field is missing (null or empty), the ids fit in 20 characters and the
code in 10, the visit date is a real date written ``YYYY-MM-DD``, the stamp a
real time written ``YYYY-MM-DD HH:MM:SS`` and the cost an optional minus, 1 to
10 digits and optionally a point with 1 or 2 digits. Text is kept exactly as
landed: no trimming and no case change.

Everything is a column expression, so parsing runs inside whole-stage code
generation and scales with the scan. Invalid lines keep their raw text and
every reason, sorted and joined by ``'; '``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.schema import FEED_RECORD_COLUMNS, RAW_COLUMNS, RAW_TEXT_LIMITS

# Whole-text forms (\z anchors at the very end, so a trailing newline fails).
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
COST_FORM = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"

LINEAGE_COLUMNS = ("record_id", "source_file", "line_no")


def _present(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c != F.lit(""))


def _int_part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def _real_stamp(text: Column, with_time: bool) -> Column:
    """Timestamp (no zone) of a text already known to have the right form; null if not a real time."""
    y, mo, d = _int_part(text, 1, 4), _int_part(text, 6, 2), _int_part(text, 9, 2)
    if with_time:
        h, mi, s = _int_part(text, 12, 2), _int_part(text, 15, 2), _int_part(text, 18, 2)
    else:
        h, mi, s = F.lit(0), F.lit(0), F.lit(0)
    ok = (y >= 1) & (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)")))


def typed_date(name: str = "encounter_date") -> Column:
    text = F.col(name)
    return F.when(text.rlike(DATE_FORM), _real_stamp(text, with_time=False)).cast("date")


def typed_stamp(name: str = "updated_at") -> Column:
    text = F.col(name)
    return F.when(text.rlike(STAMP_FORM), _real_stamp(text, with_time=True))


def typed_cost(name: str = "cost") -> Column:
    text = F.col(name)
    return F.when(text.rlike(COST_FORM), text.cast("decimal(12,2)"))


def reasons_column() -> Column:
    """Sorted array of every failed rule of a landed line (empty when valid)."""
    limits = dict(RAW_TEXT_LIMITS)
    checks = []
    for name in FEED_RECORD_COLUMNS:
        checks.append(F.when(~_present(name), F.lit(f"missing:{name}")))
        if name in limits:
            checks.append(F.when(_present(name) & (F.length(name) > limits[name]), F.lit(f"too_long:{name}")))
    checks.append(F.when(_present("encounter_date") & typed_date().isNull(), F.lit("bad_date")))
    checks.append(F.when(_present("updated_at") & typed_stamp().isNull(), F.lit("bad_timestamp")))
    checks.append(F.when(_present("cost") & typed_cost().isNull(), F.lit("bad_cost")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Lineage columns, typed record fields and ``_reasons`` (empty array when valid)."""
    typed = {"encounter_date": typed_date(), "updated_at": typed_stamp(), "cost": typed_cost()}
    out = [F.col("record_id")]
    for name in RAW_COLUMNS:
        out.append(typed[name].alias(name) if name in typed else F.col(name))
    out += [F.col("source_file"), F.col("line_no"), reasons_column().alias("_reasons")]
    return feed.select(*out)


def with_reasons(feed: DataFrame) -> DataFrame:
    """The landed lines as given plus ``_reasons`` (sorted failed rules, empty when valid)."""
    return feed.select(*[F.col(c) for c in feed.columns], reasons_column().alias("_reasons"))


def with_repairs(lines: DataFrame) -> DataFrame:
    """Lines with their known foreign date, time and amount forms rewritten, and ``repairs``, the fields concerned.

    ``MM/DD/YYYY`` dates, ``YYYY-MM-DDTHH:MM:SSZ`` stamps (same clock time) and amounts with commas between
    thousands are rewritten where the whole text has that form. All other text stays as it is.
    """
    forms = {
        "cost": (r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z", ",", ""),
        "encounter_date": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", None, "$3-$1-$2"),
        "updated_at": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z\z", None, "$1 $2"),
    }
    rewritten = {
        name: F.when(F.col(name).rlike(form), F.regexp_replace(name, part or form, new)).otherwise(F.col(name))
        for name, (form, part, new) in forms.items()
    }
    names = [F.when(F.col(name).rlike(form), F.lit(name)) for name, (form, _, _) in forms.items()]
    return lines.withColumns({**rewritten, "repairs": F.concat_ws("; ", *names)})


def typed_valid(checked: DataFrame, *more: str) -> DataFrame:
    """Valid lines of :func:`with_reasons` output, typed like the raw table, with the columns ``more``."""
    typed = {"encounter_date": typed_date(), "updated_at": typed_stamp(), "cost": typed_cost()}
    out = [F.col("record_id")]
    for name in RAW_COLUMNS:
        out.append(typed[name].alias(name) if name in typed else F.col(name))
    return checked.where(F.size("_reasons") == 0).select(*out, F.col("source_file"), F.col("line_no"), *more)


def refused(checked: DataFrame) -> DataFrame:
    """Invalid lines of :func:`with_reasons` output with raw text and joined reasons."""
    return checked.where(F.size("_reasons") > 0).select(
        *[F.col(c) for c in LINEAGE_COLUMNS],
        *[F.col(c) for c in RAW_COLUMNS],
        F.array_join("_reasons", "; ").alias("reasons"),
    )


def valid_lines(feed: DataFrame) -> DataFrame:
    """Typed valid lines: record_id, the seven typed fields, source_file, line_no."""
    return parse_feed(feed).where(F.size("_reasons") == 0).drop("_reasons")


def quarantined_lines(feed: DataFrame, keep_text: bool = False) -> DataFrame:
    """Invalid lines with every reason joined by '; '.

    ``keep_text`` adds the seven raw text fields so that a stored quarantine
    table holds what was landed next to why it was refused.
    """
    reasons = reasons_column()
    text = [F.col(c) for c in RAW_COLUMNS] if keep_text else []
    return feed.where(F.size(reasons) > 0).select(
        *[F.col(c) for c in LINEAGE_COLUMNS], *text, F.array_join(reasons, "; ").alias("reasons")
    )


def duplicate_lines(feed: DataFrame) -> DataFrame:
    """Lines landed more than once at the same file and line position.

    ``same_content`` is true when every copy has the same seven record fields
    (null equal to null): one distinct record struct per position.
    """
    record = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (
        feed.groupBy("source_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("record_id").alias("first_record_id"),
            F.count_distinct(record).alias("_contents"),
        )
        .where(F.col("copies") >= 2)
        .select("source_file", "line_no", "copies", "first_record_id", (F.col("_contents") == 1).alias("same_content"))
    )


def reason_counts(feed: DataFrame) -> DataFrame:
    """Per single refusal reason: invalid lines carrying it and the source files they came from."""
    return (
        feed.select("source_file", F.explode(reasons_column()).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("source_files"))
    )
