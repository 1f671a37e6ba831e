"""A static membership filter for 64-bit keys with no false negatives and few false positives.

Based on Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters" (2022). Each key
maps to one slot in each of three adjacent segments, and the table is solved so that the three
values XOR to the key's 16-bit fingerprint. The false-positive rate is 1 in 65,536.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64

_HEADER = struct.Struct("<QI")
_FINGERPRINT = np.dtype("<u2")
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter sized as in the paper, retrying with new seeds until the table is solved."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(
            int(log_size / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS
        )
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        size = segment_length * max(
            math.ceil(len(keys) * slots_per_key / segment_length), 3
        )
        candidate = cls(0, segment_length, np.zeros(size, _FINGERPRINT))
        while not candidate._solve(keys):
            candidate = cls(candidate.seed + 1, segment_length, candidate.table)
        return candidate

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        table = np.frombuffer(data, _FINGERPRINT, offset=_HEADER.size)
        return cls(*_HEADER.unpack_from(data), table)

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.seed, self.segment_length) + self.table.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' slot indices, with shape (3, n), and their fingerprints."""
        hashes = mix64(
            mix64(keys.view(np.uint64) + GOLDEN_GAMMA) + np.uint64(self.seed)
        )
        first_segments = (hashes >> 16) % (len(self.table) // self.segment_length - 2)
        steps = np.arange(3, dtype=np.uint64)[:, None]
        offsets = (mix64(hashes) >> steps * _MAX_SEGMENT_BITS) & (
            self.segment_length - 1
        )
        slots = (first_segments + steps) * self.segment_length + offsets
        return slots.astype(np.int64), hashes.astype(_FINGERPRINT)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then fill those slots in reverse. Return False on failure."""
        slots, fingerprints = self._locate(keys)
        degrees = np.bincount(slots.ravel(), minlength=len(self.table))
        key_sums = np.zeros(len(self.table), np.int64)
        np.add.at(key_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        layers = []
        singletons = np.flatnonzero(degrees == 1)
        while len(singletons):
            peeled, first_indices = np.unique(key_sums[singletons], return_index=True)
            layers.append((peeled, singletons[first_indices]))
            updated_slots = slots[:, peeled].ravel()
            np.subtract.at(degrees, updated_slots, 1)
            np.subtract.at(key_sums, updated_slots, np.tile(peeled, 3))
            singletons = updated_slots[degrees[updated_slots] == 1]
        if degrees.any():
            return False
        for peeled, assigned_slots in reversed(layers):
            current_xor = np.bitwise_xor.reduce(self.table[slots[:, peeled]])
            self.table[assigned_slots] = fingerprints[peeled] ^ current_xor
        return True
