"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of SHA-256 digests."""

import numpy as np

from coinherit.llm.hashing import mix

DIGEST_DTYPE = np.dtype("S32")
SLOTS_PER_BUCKET = 4
MAX_KICKS = 200


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of its two buckets; 0 marks an empty slot.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, slots: bytes):
        self.slots = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, digests: np.ndarray, n_buckets: int = 16) -> "CuckooFilter":
        """Build a filter from distinct `digests`, doubling `n_buckets` (a power of two) until they fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            if cuckoo_filter.add(digests):
                return cuckoo_filter
            n_buckets *= 2

    def contains(self, digests: np.ndarray) -> np.ndarray:
        bucket, fingerprint = self._locate(digests)
        candidate_slots = np.hstack(
            [self.slots[bucket], self.slots[self._other(bucket, fingerprint)]]
        )
        return (candidate_slots == fingerprint[:, None]).any(axis=1)

    def add(self, digests: np.ndarray) -> bool:
        """Insert digests that are not yet present. Return False on overflow, which invalidates the filter."""
        if np.count_nonzero(self.slots) + len(digests) > self.slots.size:
            return False
        (bucket, fingerprint), rng = self._locate(digests), np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(bucket):
                break
            # Insert one fingerprint per bucket. If the bucket is full, evict a random entry and reinsert it later.
            targets, insert_idx = np.unique(bucket, return_index=True)
            free = self.slots[targets] == 0
            slot = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(free)),
            )
            evicted = self.slots[targets, slot]
            self.slots[targets, slot], fingerprint[insert_idx] = (
                fingerprint[insert_idx],
                evicted,
            )
            pending = fingerprint > 0
            bucket = self._other(bucket, fingerprint)[pending]
            fingerprint = fingerprint[pending]
        return not len(bucket)

    def remove(self, digests: np.ndarray) -> None:
        """Delete distinct digests, which must be present. Other digests with the same fingerprint keep their entry."""
        bucket, fingerprint = self._locate(digests)
        for _ in range(2 * SLOTS_PER_BUCKET):
            match = self.slots[bucket] == fingerprint[:, None]
            hits = np.flatnonzero(match.any(axis=1))
            slot_idx, first = np.unique(
                SLOTS_PER_BUCKET * bucket[hits] + match[hits].argmax(axis=1),
                return_index=True,
            )
            self.slots.reshape(-1)[slot_idx] = 0
            bucket = np.delete(bucket, hits[first])
            fingerprint = np.delete(fingerprint, hits[first])
            bucket = self._other(bucket, fingerprint)

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)
        return (words[:, 0] % len(self.slots)).astype(np.int64), (
            words[:, 1] % 0xFFFF + 1
        ).astype(np.uint16)

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(fingerprint.astype(np.uint64)) % len(self.slots)).astype(
            np.int64
        )
