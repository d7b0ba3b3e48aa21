"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over cryptographic digests."""

from array import array
from collections.abc import Collection
from struct import unpack_from

SLOTS_PER_BUCKET = 4
MIN_BUCKETS = 16
MAX_EVICTIONS = 200
EMPTY_SLOT = 0


class CuckooFilter:
    """Approximate membership filter that stores a 16-bit fingerprint of each digest in one of two buckets.

    It has no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(
        self, slots: bytes = bytes(2 * SLOTS_PER_BUCKET * MIN_BUCKETS)
    ) -> None:
        self._slots = array("H", slots)
        self.nests = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def holding(cls, digests: Collection[bytes], num_buckets: int) -> "CuckooFilter":
        """Build a filter from ``digests``, doubling ``num_buckets`` (a power of two) until they all fit."""
        while not all(
            map(
                (
                    cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
                ).insert,
                digests,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._locate(digest)
        return fingerprint in self._occupants(bucket) or fingerprint in self._occupants(
            self._other(bucket, fingerprint)
        )

    def insert(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow loses a fingerprint, so the filter must then be rebuilt from the stored digests.
        """
        fingerprint, bucket = self._locate(digest)
        if self._replace(bucket, EMPTY_SLOT, fingerprint):
            return True
        for eviction in range(MAX_EVICTIONS):
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, EMPTY_SLOT, fingerprint):
                return True
            slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + eviction) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
        return False

    def delete(self, digest: bytes) -> None:
        """Delete a previously inserted digest. Deleting any other digest may remove a colliding fingerprint."""
        fingerprint, bucket = self._locate(digest)
        if not self._replace(bucket, fingerprint, EMPTY_SLOT):
            self._replace(self._other(bucket, fingerprint), fingerprint, EMPTY_SLOT)

    def _locate(self, digest: bytes) -> tuple[int, int]:
        """Derive the fingerprint and bucket from the digest's suffix, leaving its prefix for sharding across filters."""
        fingerprint, bucket_hash = unpack_from("<HI", digest, -6)
        return fingerprint or 1, bucket_hash % self.nests

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 16)) % self.nests

    def _occupants(self, bucket: int) -> array:
        return self._slots[bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._occupants(bucket)
        if found := old in fingerprints:
            self._slots[bucket * SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return found
