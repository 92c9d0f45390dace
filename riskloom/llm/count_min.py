"""A sharded count-min sketch that scales with the data and never has to fit on a single machine.

A key's hash determines a shard and a 32-bit address, and the address selects one counter in each row
of that shard. Each data partition, called a block, builds a sparse partial sketch of its addresses
and their counts. Each shard merges the partial sketches and returns to every block the estimates
for its own addresses. An estimate is never below the true count, up to the ``SATURATED`` cap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import binary_array_from_buffers, raw
from riskloom.llm.words import mix64

SATURATED = np.iinfo(np.uint16).max

PARTIAL_SCHEMA = "shard long, block long, addresses binary, counts binary"
ESTIMATE_SCHEMA = "shard long, block long, estimates binary"


@dataclass(frozen=True)
class ShardedCountMin:
    """Sketch dimensions: ``shards`` tables of ``depth`` rows with ``width`` counters each."""

    shards: int
    width: int
    depth: int = 4

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one block's partial sketch, with a ``PARTIAL_SCHEMA`` row for each shard that its keys map to."""
        global_addresses, counts = np.unique(self._places(hashes), return_counts=True)
        shards, shard_starts = np.unique(global_addresses >> 32, return_index=True)
        offsets = np.append(shard_starts, len(global_addresses))
        return pa.table(
            {
                "shard": shards.astype(np.int64),
                "block": np.full(len(shards), block_id),
                "addresses": binary_array_from_buffers(
                    global_addresses.astype(np.uint32), offsets
                ),
                "counts": binary_array_from_buffers(
                    np.minimum(counts, SATURATED).astype(np.uint16), offsets
                ),
            }
        )

    def merge(self, partials: pa.Table) -> pa.Table:
        """Merge all partial sketches of one shard and return an ``ESTIMATE_SCHEMA`` row per block."""
        addresses = raw(partials["addresses"])[0].view(np.uint32).astype(np.uint64)
        count_bytes, offsets = raw(partials["counts"])
        # Float counters are exact well beyond the saturation limit and avoid integer overflow.
        counts = count_bytes.view(np.uint16).astype(np.float32)
        estimates = np.full(len(counts), SATURATED, np.float32)
        for row in range(1, self.depth + 1):
            indices = (
                mix64(addresses | np.uint64(row << 32)) % np.uint64(self.width)
            ).astype(np.intp)
            counters = np.zeros(self.width, np.float32)
            np.add.at(counters, indices, counts)
            np.minimum(estimates, counters[indices], out=estimates)
        packed_estimates = binary_array_from_buffers(
            estimates.astype(np.uint16), offsets // 2
        )
        return partials.select(["shard", "block"]).append_column(
            "estimates", packed_estimates
        )

    def estimates(self, hashes: np.ndarray, block_estimates: pa.Table) -> np.ndarray:
        """Return the estimated count of each key a block was sketched from, given that block's ``merge`` rows."""
        _, inverse_indices = np.unique(self._places(hashes), return_inverse=True)
        return raw(block_estimates.sort_by("shard")["estimates"])[0].view(np.uint16)[
            inverse_indices
        ]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.shards << 32)
