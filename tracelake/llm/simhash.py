"""Find and remove near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Null text is treated as empty, and long texts are not truncated. Duplicate rows belong to the same connected
component, but a shared id alone does not link rows. Empty input produces empty output.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracelake.llm.batches import make_text_udf
from tracelake.llm.components import connected_components
from tracelake.llm.corpus import restore_input_columns, stash_input_columns
from tracelake.llm.hamming_trie import BITS, MAX_KEYS_PER_TASK, find_spanning_edges
from tracelake.operators.keyed import broadcast_if_fits, join_skewed
from tracelake.session import checkpoint_as_table, work_tables

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """Link documents whose 64-bit fingerprints are within a Hamming distance of ``max_distance``.

    Text is split on ASCII whitespace, with only A-Z lowercased. A text shorter than a shingle forms a
    single shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting
    duplicates, so ties give 0. A text with no words has fingerprint 0 and is linked like any other.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_keys_per_task: int = MAX_KEYS_PER_TASK

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit SimHash fingerprint of ``text`` as a bigint."""

        def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
            return np.array(
                [
                    _compute_fingerprint(content, self.shingle_words)
                    for content in texts
                ],
                np.int64,
            )

        return make_text_udf(compute_fingerprints, "bigint")(text)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids are null.
        """
        df = checkpoint_as_table(
            docs.select("doc_id", self.fingerprint("text").alias("fingerprint"))
        )
        df = join_skewed(df, self._groups(df), ["fingerprint"], "left")
        return df.select(
            "doc_id",
            "fingerprint",
            F.coalesce("first_id", "doc_id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component. Ties keep exactly one row."""
        fingerprinted = stash_input_columns(
            docs, doc_id=F.col("doc_id"), fingerprint=self.fingerprint("text")
        )
        df = checkpoint_as_table(fingerprinted)
        df = join_skewed(df, self._groups(df), ["fingerprint"], "left")
        # Only rows with their component's smallest id need to be shuffled to break ties.
        candidates = df.filter(
            F.col("component").isNotNull()
            & F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
        min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        canonical = (
            candidates.select("component", F.struct("*").alias("row"))
            .groupBy("component")
            .agg(min_row)
        )
        return restore_input_columns(
            df.filter(F.col("component").isNull()).union(canonical.select("row.*"))
        )

    def _groups(self, df: DataFrame) -> DataFrame:
        """Map each ``fingerprint`` to its ``component`` and ``first_id``, for components with multiple rows."""
        with work_tables(df.sparkSession) as materialize:
            fingerprint_stats = materialize(
                df.groupBy("fingerprint").agg(
                    F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
                )
            )
            keys = fingerprint_stats.select("fingerprint")
            edges = find_spanning_edges(
                keys, self.max_distance, materialize, self.max_keys_per_task
            )
            labels = connected_components(edges, materialize).withColumnRenamed(
                "node", "fingerprint"
            )
            members = materialize(
                fingerprint_stats.join(labels, "fingerprint", "left")
                .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
                .select(
                    "fingerprint",
                    "doc_id",
                    F.coalesce("component", "fingerprint").alias("component"),
                )
            )
            min_doc_ids = members.groupBy("component").agg(
                F.min("doc_id").alias("first_id")
            )
            component_lookup = checkpoint_as_table(
                join_skewed(members.drop("doc_id"), min_doc_ids, ["component"])
            )
        return broadcast_if_fits(component_lookup)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + SHINGLE_BATCH_SIZE].view(np.uint8)
        ).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]
