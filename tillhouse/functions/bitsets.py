"""Integer bitsets stored as 64-bit words. Setting a bit is idempotent, so inputs need no deduplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, lit, shiftright

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.values import ColumnOrName, column


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the word that contains the value's bit."""
    return shiftright(value, 6)


def bit_mask(value: ColumnOrName) -> Column:
    """Return a mask with only the value's bit set. Combine masks with ``bit_or``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), column(value).bitwiseAND(63).cast("int")
    )


def members(word: ColumnOrName) -> Column:
    """Aggregate: return the bitset's cardinality (number of set bits). Expects one row per word index."""
    return zero_if_null(F.sum(bit_count(word)))
