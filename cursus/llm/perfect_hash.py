"""A minimal perfect hash of byte strings (Belazzougui et al., "Hash, displace, and compress", 2009)."""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys also map to one of these slots.

    Keys are hashed into n buckets. A bucket with multiple keys stores the first seed that maps them all to distinct
    free slots. A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs some keys, all different")
        self.size = len(keys)
        self.seeds = array("i", [0]) * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh3_64_intdigest(key) % self.size, []).append(key)
        free_slots = set(range(self.size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            self.seeds[bucket] = (
                self._place(bucket_keys, free_slots)
                if len(bucket_keys) > 1
                else ~free_slots.pop()
            )

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxh3_64_intdigest(key) % self.size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self.size

    def _place(self, bucket_keys: list[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self.size for key in bucket_keys}
            if len(slots) == len(bucket_keys) and slots <= free_slots:
                free_slots -= slots
                return seed
