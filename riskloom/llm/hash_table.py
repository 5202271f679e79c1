"""A compact hash table from 64-bit hashes to integers, with vectorized lookups and inserts."""

from dataclasses import dataclass

import numpy as np

MISSING = -1


@dataclass(frozen=True)
class HashTable:
    """Open addressing with linear probing, backed by two flat arrays. Key 0 marks an empty slot."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room_for(
        cls, num_entries: int, value_dtype: type = np.int64
    ) -> "HashTable":
        """Create an empty table that fits ``num_entries`` at a load factor of at most 0.5."""
        num_slots = 2 << max(num_entries - 1, 1 << 12).bit_length()
        return cls(np.zeros(num_slots, np.uint64), np.zeros(num_slots, value_dtype))

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Build a table from distinct keys and their 32-bit values."""
        table = cls.with_room_for(len(keys), np.int32)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._slots(keys)
        return np.where(self.keys[slots] != 0, self.values[slots], MISSING)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Upsert distinct keys. If several collide on a slot, one is stored and the rest retry."""
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            is_stored = self.keys[slots] == keys
            self.values[slots[is_stored]] = values[is_stored]
            keys = keys[~is_stored]
            values = values[~is_stored]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if it is absent."""
        mask = len(self.keys) - 1
        slots = keys.view(np.int64) & mask
        slot_keys = self.keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & mask
            slot_keys = self.keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys != 0)]
        return slots
