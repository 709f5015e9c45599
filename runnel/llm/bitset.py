"""A set of hashed keys of fixed size, to leave out most rows before a join decides exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # 2 MB, whatever the number of keys


def hashed_bits(rows: DataFrame, key: Column) -> np.ndarray:
    """A bit for each ``long`` key modulo ``BITS``, as 64-bit words.

    Absent keys are rarely held while there are far fewer keys than bits; with
    more, the set lets more rows through and never loses one.
    """
    places = rows.select(F.pmod(key, F.lit(BITS)).cast("int").alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
    bits = np.zeros(BITS // 64, np.int64)
    for row in words.toLocalIterator():  # at most BITS / 64 rows
        bits[row.word] = row.bits
    return bits


def held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the ``int64`` keys may be in the set."""
    place = keys % BITS
    return (bits[place >> 6] >> (place & 63)) & 1 == 1
