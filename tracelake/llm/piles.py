"""Hash-partition records in batches when they are too small to justify one row each.

A batch is a row with a ``pile`` (partition) id and one list column per record field. Each task emits one
batch for every partition it has records for. With very many partitions, batches would shrink to single
records, so each task's fan-out is bounded. Records instead reach their target partition through a
multi-hop shuffle, in which each hop resolves one digit of the partition id.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tracelake.llm.batches import find_run_starts

MAX_FAN_OUT = 4_096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Records = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Piles:
    """Hash partitioner that co-locates records by 64-bit ``key`` in ``fan_out ** hops`` balanced partitions."""

    key: Callable[[Records], np.ndarray]
    fan_out: int
    hops: int

    @classmethod
    def at_least(cls, count: int, key: Callable[[Records], np.ndarray]) -> "Piles":
        """Create a partitioner with at least ``count`` partitions, using as few hops as possible."""
        hops = max(1, math.ceil(math.log(count, MAX_FAN_OUT)))
        return cls(key, math.ceil(count ** (1 / hops)), hops)

    def send(self, records: Records) -> pa.RecordBatch:
        """Batch a task's records for the first hop. They all start from the same arbitrary partition."""
        start_partition = (
            int(_hash_keys(self.key(records)).sum()) % self.fan_out**self.hops
        )
        return self._packs(records, start_partition, hop=0)

    def process(
        self, batches_df: DataFrame, func: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle batched records to their target partitions and apply ``func`` to each partition."""
        for hop in range(1, self.hops):
            batches_df = self._forwarded(batches_df, hop)
        return batches_df.groupBy("pile").applyInArrow(
            lambda pile: func(_unpack_records(pile)), schema
        )

    def _forwarded(self, batches_df: DataFrame, hop: int) -> DataFrame:
        def rebatch(pile: pa.Table) -> pa.Table:
            return pa.table(
                self._packs(_unpack_records(pile), pile["pile"][0].as_py(), hop)
            )

        return batches_df.groupBy("pile").applyInArrow(rebatch, batches_df.schema)

    def _packs(self, records: Records, pile: int, hop: int) -> pa.RecordBatch:
        place_value = self.fan_out**hop
        digits = _hash_keys(self.key(records)) // place_value % self.fan_out
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        run_starts = find_run_starts(digits[order])
        offsets = np.append(run_starts, len(order))
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, field[order])
            for name, field in records.items()
        }
        target_partitions = (
            pile
            + (digits[order[run_starts]] - pile // place_value % self.fan_out)
            * place_value
        )
        return pa.record_batch({"pile": target_partitions, **list_columns})


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(24)).view(np.int64)


def _unpack_records(batches: pa.Table) -> Records:
    return {
        name: pc.list_flatten(batches[name]).to_numpy()
        for name in batches.column_names[1:]
    }
