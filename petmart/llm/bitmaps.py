"""Bitmaps of fixed size that show tasks which values another part of a job has met.

A value's place comes from its hash, so a set bit may belong to another value.  Use them only
where such a false hit costs some work and never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 26


def place_of(hashes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit hash in a bitmap."""
    return (hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def shared_bitmap(rows: DataFrame, hashed: Column) -> Broadcast:
    """A broadcast bitmap with the bit of every non-null hash set; it is built on the executors."""
    place = F.shiftrightunsigned(hashed, 64 - BITMAP_BITS) + 1  # the first bucket is that of 1 to 32768
    buckets = rows.where(hashed.isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():  # all of them are one bitmap
        start = (row["bucket"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = place_of(hashes)
    return (bitmap[place >> 3] >> (place & 7) & 1).astype(bool)
