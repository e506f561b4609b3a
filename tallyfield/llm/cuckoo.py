"""A cuckoo filter of digests (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014)."""

import struct
from collections.abc import Collection
from typing import Self

NEST_SLOTS = 4
MAX_EVICTIONS = 200
MAX_TAG = 2**16 - 1


class CuckooFilter:
    """Stores a 16-bit fingerprint (tag) of each digest in one of two candidate buckets (nests).

    Lookups have no false negatives and a low false positive rate.
    """

    def __init__(self, n_buckets: int = 16):
        self.n_nests = n_buckets
        self.slots = [0] * (n_buckets * NEST_SLOTS)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a filter from the output of ``bytes(filter)``."""
        cuckoo_filter = cls(len(data) // 2 // NEST_SLOTS)
        cuckoo_filter.slots = list(struct.unpack(f"<{len(cuckoo_filter.slots)}H", data))
        return cuckoo_filter

    @classmethod
    def holding(cls, digests: Collection[bytes], n_buckets: int = 16) -> Self:
        """Build a filter from distinct ``digests``, doubling ``n_buckets`` until they all fit."""
        while not all(map((cuckoo_filter := cls(n_buckets)).add, digests)):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return struct.pack(f"<{len(self.slots)}H", *self.slots)

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._place(digest)
        return self._slot_with(fingerprint, fingerprint, bucket) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a new digest. Return False on overflow: a fingerprint was dropped and the filter must be rebuilt."""
        fingerprint, bucket = self._place(digest)
        for eviction in range(MAX_EVICTIONS):
            if (free_slot := self._slot_with(0, fingerprint, bucket)) is not None:
                self.slots[free_slot] = fingerprint
                return True
            victim_slot = bucket * NEST_SLOTS + (fingerprint + eviction) % NEST_SLOTS
            fingerprint, self.slots[victim_slot] = self.slots[victim_slot], fingerprint
            bucket = self._other_nest(fingerprint, bucket)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest that is known to be a member."""
        fingerprint, bucket = self._place(digest)
        self.slots[self._slot_with(fingerprint, fingerprint, bucket)] = 0

    def _place(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:4]) % MAX_TAG + 1,
            int.from_bytes(digest[4:12]) % self.n_nests,
        )

    def _other_nest(self, fingerprint: int, bucket: int) -> int:
        """Return a fingerprint's alternate bucket, given either of its two. Uses Knuth's multiplicative hash."""
        return ((fingerprint * 2654435761 >> 8) - bucket) % self.n_nests

    def _slot_with(self, value: int, fingerprint: int, bucket: int) -> int | None:
        for start in (
            bucket * NEST_SLOTS,
            self._other_nest(fingerprint, bucket) * NEST_SLOTS,
        ):
            if value in self.slots[start : start + NEST_SLOTS]:
                return self.slots.index(value, start)
        return None
