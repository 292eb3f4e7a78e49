"""Words of a text as 64-bit hashes, and a bit table that tells which hashes a search can skip.

Words are runs of digits, ASCII letters and characters beyond ASCII; only A to Z are
lower-cased.  Different words share a hash with a chance of about 2**-56.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 1 << 20
MOST_BITS = 26

# Bytes of words as themselves or lower-cased, all others 0.
LOWERED = np.zeros(256, np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    LOWERED[_kept] = _kept
LOWERED[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits, one to one."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@cache
def _factors(bits: int) -> np.ndarray:
    return mixed(np.arange(1, (1 << bits) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def factors(n: int) -> np.ndarray:
    """At least ``n`` odd 64-bit factors, always the same ones."""
    return _factors(max(8, n.bit_length()))


def _hashed(data: np.ndarray) -> np.ndarray:
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.concatenate(([0] if inside[0] else [], edges, [len(data)] if inside[-1] else [])).astype(np.int64)
    if not len(edges):
        return np.empty(0, np.uint64)
    sizes = edges[1::2] - edges[::2]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(starts[-1] + sizes[-1]) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat(data[inside] * factors(int(sizes.max()))[place], starts))


def word_hashes(text: bytes | memoryview) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order.  Long texts are taken in parts that end between words."""
    data = LOWERED[np.frombuffer(text, np.uint8)]
    parts, start = [], 0
    while start < len(data):
        end = start + PART
        while end < len(data) and data[end]:
            gap = np.flatnonzero(data[end:end + PART] == 0)
            end += int(gap[0]) if len(gap) else PART
        parts.append(_hashed(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


class HashTable:
    """A bit for each group of hashes with the same leading bits: unset where a set has none of them."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column of 64-bit hashes.  The table takes 8 MB at most, whatever their number."""
        name, = hashes.columns
        self.bits = min(MOST_BITS, max(15, (16 * hashes.count()).bit_length()))
        slot = F.shiftrightunsigned(name, 64 - self.bits) + 1
        parts = hashes.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
        self.table = np.zeros((1 << self.bits) // 8, np.uint8)
        for part, bitmap in parts.collect():
            self.table[(part - 1) * len(bitmap):part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
