"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

One frequency table serves every block of a file. A block is dealt over many
interleaved lanes, each with a state of its own, so that numpy codes one id of every
lane at a time. Blocks do not depend on each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 4096
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63) and spill 32 bits at a time
WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Ids with their shares of 2**bits slots."""

    ids: np.ndarray
    shares: np.ndarray
    bits: int

    @classmethod
    def of(cls, tokens: np.ndarray) -> FrequencyTable:
        """The table that fits `tokens`; every id in them gets at least one slot."""
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        counts = counts[ids]
        bits = max(12, int(len(ids)).bit_length() + 3)
        slots = 1 << bits
        shares = np.maximum(1, counts * slots // max(1, len(tokens)))
        # Rounding leaves some slots over or lacking; the largest shares take the difference.
        order = np.argsort(-shares, kind="stable")
        left = slots - int(shares.sum())
        if len(ids) and left > 0:
            shares[order[0]] += left
        for i in order if left < 0 else ():
            taken = min(-left, int(shares[i]) // 2)
            shares[i] -= taken
            left += taken
            if left == 0:
                break
        return cls(ids.astype("<u4"), shares.astype("<u4"), bits)

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.shares[:-1], dtype=np.uint64)]).astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, table: FrequencyTable):
        self.table = table
        self.shares = table.shares.astype(np.uint64)
        self.starts = table.starts if len(table.ids) else np.zeros(0, np.uint64)
        self.bits = np.uint64(table.bits)
        self.limits = self.shares << np.uint64(63 - table.bits)
        self.slots: np.ndarray | None = None
        self.index = np.zeros(int(table.ids[-1]) + 1 if len(table.ids) else 0, np.int32)
        self.index[table.ids] = np.arange(len(table.ids))

    def encode(self, tokens: np.ndarray) -> bytes:
        if not len(tokens):
            return b""
        symbols = self.index[tokens]
        states = np.full(LANES, LOW)
        spilled: list[np.ndarray] = []
        for start in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
            step = symbols[start:start + LANES]
            lanes = states[:len(step)]
            full = lanes >= self.limits[step]
            spilled.append(lanes[full].astype("<u4"))
            lanes[full] >>= WORD
            shares = self.shares[step]
            whole = lanes // shares
            states[:len(step)] = (whole << self.bits) + (lanes - whole * shares) + self.starts[step]
        return states.astype("<u8").tobytes() + b"".join(x.tobytes() for x in reversed(spilled))

    def decode(self, data: bytes, count: int) -> np.ndarray:
        """The `count` ids that `encode` made `data` from."""
        out = np.empty(count, "<u4")
        if not count:
            return out
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.shares), dtype=np.int32),
                                   self.table.shares.astype(np.int64))
        states = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
        mask, used = np.uint64((1 << self.table.bits) - 1), 0
        for start in range(0, count, LANES):
            lanes = states[:min(LANES, count - start)]
            slot = lanes & mask
            symbols = self.slots[slot]
            lanes = self.shares[symbols] * (lanes >> self.bits) + slot - self.starts[symbols]
            low = np.flatnonzero(lanes < LOW)
            lanes[low] = (lanes[low] << WORD) | words[used:used + len(low)]
            used += len(low)
            states[:len(lanes)] = lanes
            out[start:start + len(lanes)] = self.table.ids[symbols]
        return out
