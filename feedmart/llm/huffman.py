"""Canonical, length-limited Huffman coding of integer ids, in blocks of numpy arrays."""

from __future__ import annotations

import heapq

import numpy as np

LANE = 64  # ids between two checkpoints


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits for each id, 0 for ids that don't occur; none is longer than ``max_bits``."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need more than {max_bits} bits")
    heap = [(int(counts[i]), k) for k, i in enumerate(used)]
    heapq.heapify(heap)
    parent = np.zeros(2 * len(used) - 1, np.int64)
    for node in range(len(used), len(parent)):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        parent[a[1]] = parent[b[1]] = node
        heapq.heappush(heap, (a[0] + b[0], node))
    depth = np.zeros(len(parent), np.int64)
    for node in range(len(parent) - 2, -1, -1):
        depth[node] = depth[parent[node]] + 1
    bits = np.minimum(depth[:len(used)], max_bits)
    # Cutting long codes overfills the code space: lengthen the rarest shorter codes until all fit.
    room = (1 << max_bits) - int((1 << (max_bits - bits)).sum())
    rarest = np.argsort(counts[used], kind="stable")
    for k in rarest:
        while room < 0 and bits[k] < max_bits:
            bits[k] += 1
            room += 1 << (max_bits - int(bits[k]))
    for k in rarest[::-1]:
        while bits[k] > 1 and room >= 1 << (max_bits - int(bits[k])):
            room -= 1 << (max_bits - int(bits[k]))
            bits[k] -= 1
    lengths[used] = bits
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.max_bits = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.max_bits - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (self.max_bits - self.lengths[order])
        self.symbol = np.zeros(1 << self.max_bits, np.uint32)
        filled = np.repeat(order, spans)
        self.symbol[:len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """(bit offset of every 64th id, bits)."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word = starts >> 5
        window = self.codes[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
        n = int(ends[-1] + 31 >> 5) + 1 if len(ids) else 0
        # Codes don't overlap, so adding them sets the bits; sums below 2**32 are exact.
        words = np.bincount(word, window >> np.uint64(32), n) + np.bincount(
            word + 1, window & np.uint64(0xFFFFFFFF), n + 1)[:n]
        return starts[::LANE].astype(np.uint32), words.astype(">u4").tobytes()

    def decode(self, offsets: np.ndarray, bits: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block; all stretches between checkpoints advance together."""
        b = np.frombuffer(bits + b"\0\0\0\0", np.uint8).astype(np.uint32)
        peek = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
        at = offsets.astype(np.int64)
        out = np.zeros((LANE, len(at)), np.uint32)
        for step in range(min(LANE, n)):
            found = self.symbol[(peek[np.minimum(at >> 3, len(peek) - 1)] << (at & 7).astype(np.uint32))
                                >> np.uint32(32 - self.max_bits)]
            out[step] = found
            at += self.lengths[found]
        return out.T.reshape(-1)[:n]
