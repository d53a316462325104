"""Shared text classifier utilities: bounded training samples, holdout folds and sparse feature matrices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.batches import encode_utf8, iter_chunks, find_run_starts
from tracelake.llm.corpus import text_or_empty
from tracelake.session import Materializer


@dataclass(frozen=True)
class Fold:
    """A hash-based split: documents where ``crc32(cast(doc_id as string)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether a row is in this fold. Rows with a null id belong to no fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


@dataclass(frozen=True)
class SampleLimits:
    """Caps a training sample at ``examples`` labeled texts and ``text_bytes`` bytes in total."""

    examples: int
    text_bytes: int

    def draw(
        self, docs: DataFrame, labels: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return ``rank``, ``label`` and full ``text`` for the labeled documents with the lowest id hashes.

        Ids with null or conflicting labels are treated as unlabeled. The sample keeps one text per id and
        deduplicates identical texts.
        """
        rank = F.xxhash64("doc_id").alias("rank")
        consistent_labels = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .filter(F.col("label").isin(0, 1))
        )
        labeled_ids = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_ids = materialize(
            labeled_ids.select("doc_id", rank, "label")
            .orderBy("rank")
            .limit(self.examples)
        )
        examples = materialize(
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sampled_ids), "doc_id")
            .select(
                "rank",
                F.col("label").cast("int"),
                "text",
                F.xxhash64("text").alias("hash"),
            )
            .distinct()
            .withColumn("size", F.octet_length("text"))
            .filter(F.col("size") <= self.text_bytes)
        )
        deduped_by_id = examples.groupBy("rank").agg(
            F.min(F.struct("hash", "size")).alias("text")
        )
        within_budget = (
            deduped_by_id.groupBy("text.hash", "text.size")
            .agg(F.min("rank").alias("rank"))
            .withColumn("so_far", F.sum("size").over(Window.orderBy("rank")))
            .filter(F.col("so_far") <= self.text_bytes)
        )
        return examples.join(
            F.broadcast(materialize(within_budget)), ["rank", "hash"]
        ).select("rank", "label", "text")


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix. The entries of row ``r`` start at ``offsets[r]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, row_count: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs. Column indices must be below 2^31."""
        pairs = np.sort(rows.astype(np.int64) << 32 | columns)
        run_starts = find_run_starts(pairs)
        counts = np.diff(run_starts, append=len(pairs))
        pairs = pairs[run_starts]
        offsets = np.searchsorted(pairs, np.arange(row_count + 1) << 32)
        return cls(offsets, pairs.astype(np.int32), counts)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.bincount(self.rows(), self.values * weights[self.columns], len(self))


def collect_training_data(
    sample: DataFrame, feature_fn: Callable[[list[bytes]], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Featurize a sample on the executors and collect its features and labels, ordered by rank."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                output = batch[chunk].select(["rank", "label"])
                features = feature_fn(encode_utf8(batch["text"][chunk]))
                values = features.values.astype(np.float32)
                for name, entries in (
                    ("columns", features.columns),
                    ("values", values),
                ):
                    output = output.append_column(
                        name, pa.ListArray.from_arrays(features.offsets, entries)
                    )
                yield output

    schema = "rank bigint, label int, columns array<int>, values array<float>"
    table = sample.mapInArrow(featurize, schema).toArrow().sort_by("rank")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    feature_matrix = SparseRows(
        columns.offsets.to_numpy(), columns.values.to_numpy(), values.values.to_numpy()
    )
    return feature_matrix, table["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
