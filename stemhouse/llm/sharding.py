"""A reproducible shuffle into shards, by a keyed permutation of global row numbers.

A row's place follows from its number by arithmetic, and the row at a place likewise. So a new seed
gives a new epoch's order without another sort, and a loader can tell which row any slot holds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, to_json, xxhash64

from stemhouse.llm.batches import splitmix64
from stemhouse.operators.numbering import add_row_numbers
from stemhouse.operators.shape import quoted
from stemhouse.session import register_module_by_value
from stemhouse.storage.scratch import Materialized, Scratch

register_module_by_value(__name__)

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A permutation of 0 to `size` - 1: a Feistel network with cycle walking.

    The network permutes the next power of four, and is applied again until a number falls back
    into range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    seed: int = 0

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = np.full(FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)
        return splitmix64(
            splitmix64(seeds) + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = numbers.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} have a place")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        half = (1 << half_bits) - 1
        walking = np.arange(len(values))
        while len(walking):
            left = values[walking] >> half_bits
            right = values[walking] & half
            for key in keys:
                left, right = right, left ^ (splitmix64(right ^ key) & half)
            # With the halves swapped back, reversing the keys reverses the network.
            values[walking] = right << half_bits | left
            walking = walking[values[walking] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    rows: DataFrame, scratch: Scratch, shards: int, seed: int = 0
) -> DataFrame:
    """Add `row_no`, `shard` and `slot`, in place of columns so named. Counts differ by one at most.

    Rows are numbered from 0 by `doc_id`, null first, and then by a hash of the whole row, so the
    result does not depend on how the input is partitioned. Repeated rows get a place each.
    """
    whole_row = to_json(struct(*map(quoted, rows.columns)))
    numbered = add_row_numbers(
        rows, "row_no", ["doc_id", xxhash64(whole_row)], scratch, after=-1
    )
    return with_shard_and_slot(numbered, shards, seed)


def with_shard_and_slot(
    numbered: Materialized, shards: int, seed: int = 0
) -> DataFrame:
    """Set `shard` and `slot` from a dense `row_no`, without moving any row."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    permutation = Permutation(numbered.count, seed)

    @arrow_udf("long")
    def position(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(numbers.to_numpy()))

    return numbered.rows.withColumn("shard", position("row_no")).withColumns(
        {
            "shard": (col("shard") % shards).cast("int"),
            "slot": expr(f"shard div {shards}"),
        }
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new folder of Parquet files under `shard=<n>`, each a range of slots in order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
