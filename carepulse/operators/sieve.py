"""Find the rows of a large table that a smaller one concerns, without shuffling the large one whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 32
WORDS = 8  # of 64 bits, in each row of the bit field
MAX_BITS = 2**28  # 32 MB


def split_by_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], n: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``keys`` may occur in ``wanted``, and those whose keys surely do not.

    Each row of ``wanted`` sets one bit of a field that every task gets, so ``rows`` stay where they are. About one in 32 of
    the rows without a match is in the first part too, more if ``wanted`` has over 8 million rows. Null keys match each other.
    ``n`` is the number of rows of ``wanted``; without it they are counted.
    """
    fields = min(MAX_BITS, BITS_PER_ROW * (wanted.count() if n is None else n)) // (64 * WORDS) + 1
    code = F.xxhash64(*keys)
    field, word = F.pmod(code, F.lit(fields)), F.shiftrightunsigned(code, 61).cast("int")
    bit = F.shiftrightunsigned(code, 55).bitwiseAND(F.lit(63)).cast("int")
    own = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = [F.coalesce(F.bit_or(F.when(word == w, own)), F.lit(0).cast("bigint")) for w in range(WORDS)]
    bits = wanted.groupBy(field.alias("_field")).agg(F.array(*words).alias("_words"))
    found = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    marked = rows.withColumn("_field", field).join(F.broadcast(bits), "_field", "left").withColumn("_found", found)
    return marked.where("_found").select(*rows.columns), marked.where("NOT _found").select(*rows.columns)
