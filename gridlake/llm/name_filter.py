"""A bitmap of bounded size that tells tasks which 64-bit names may be in a set.

It never misses a name of the set. For other names, the answer "may be" is wrong in at most
one case of 16, until the set outgrows the largest bitmap. Work that uses it therefore stays
exact at any size, and only saves less.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

# Largest bitmap, in bits (32 MB), and bits for each name up to there.
MOST_BITS = 2 ** 28
BITS_PER_NAME = 16
# Bits that Spark's bitmap functions keep in one row.
ROW_BITS = 32_768


def build_filter(names: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the column ``name`` (long), built in blocks by Spark."""
    names = stored(names.select("name"))
    bits = ROW_BITS
    wanted = names.count() * BITS_PER_NAME
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    place = F.col("name").bitwiseAND(F.lit(bits - 1)) + 1
    blocks = (names.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")))
    bitmap = np.zeros(bits // 8, np.uint8)
    for block, content in blocks.toLocalIterator():
        start = (block - 1) * ROW_BITS // 8
        bitmap[start:start + ROW_BITS // 8] = np.frombuffer(content, np.uint8)
    return names.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each name (unsigned), whether it may be in the set."""
    place = names & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
