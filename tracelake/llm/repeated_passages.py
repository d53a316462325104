"""Exact substring deduplication: use a suffix array to remove passages found in an earlier document.

The suffix array is built in buckets. Each suffix is bucketed by its anchor: the minimum hash of the byte
n-grams in its first ``min_bytes`` bytes. Suffixes with the same prefix therefore share a bucket, as do
most adjacent suffixes in a text, which are shuffled together as one segment. A bucket with only one
document cannot remove anything, so a first pass finds the shared buckets and only those are built and sorted.
Identical texts have identical suffixes, so only the first copy is added to the array.

Null text is treated as empty, and long texts are split into overlapping blocks so nothing is skipped. Other
columns pass through, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import prevent_inlining, alias_columns, sum_or_zero
from tracelake.llm.batches import (
    encode_utf8,
    iter_chunks,
    concat_ranges,
    find_run_starts,
)
from tracelake.llm.corpus import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from tracelake.llm.expressions import between, merge_spans
from tracelake.llm.piles import Piles, Records
from tracelake.llm.suffix_sort import DIGIT_BYTES, compute_suffix_ranks
from tracelake.operators.keyed import broadcast_if_fits, join_skewed, union_all
from tracelake.session import Materializer, checkpoint_as_table, work_tables

MAX_SEGMENT_SUFFIXES = 64
BLOCK_BYTES = 1 << 16
CHUNK_BYTES = 4 << 20
TEXT_BYTES_PER_PILE = 4 << 20
_HASH_MULTIPLIER = ("doc_id", "text_hash")  # Join key columns that identify a text.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PACKS_SCHEMA = "pile bigint, anchor array<bigint>, doc_id array<bigint>"
_SEGMENTS_SCHEMA = (
    "anchor bigint, doc_id bigint, text_hash bigint, start int, content binary"
)
_REPEATED_RANGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, content binary"
)


@dataclass(frozen=True)
class RepeatedPassageRemover:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs under a smaller ``doc_id``.

    Texts are compared as their original, unmodified UTF-8 bytes. Duplicates within a document or between
    rows with the same id are kept. Rows with a null id are left intact and cause no removals in other rows.

    Attributes:
        segments_per_sort: approximate number of segments held in memory per sort. Larger buckets are split.
    """

    min_bytes: int = 50
    segments_per_sort: int = 4_096

    def __post_init__(self) -> None:
        if self.min_bytes < DIGIT_BYTES or self.segments_per_sort < 4:
            raise ValueError(
                f"Passages need at least {DIGIT_BYTES} bytes, and sorts at least 4 segments."
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Add ``removed``, the merged byte spans that were removed, and ``kept``, the remaining bytes.

        ``kept`` is binary because a span may start or end inside a multibyte character.
        """
        df = stash_input_columns(
            docs,
            doc_id=F.col("doc_id").cast("bigint"),
            text_hash=F.xxhash64("text"),
            content=text_or_empty().cast("binary"),
        )
        can_match = F.col("doc_id").isNotNull() & (
            F.length("content") >= self.min_bytes
        )
        texts = df.select("doc_id", "text_hash", "content").filter(can_match)
        with work_tables(docs.sparkSession) as materialize:
            digest_cols = alias_columns(
                digest=F.unhex(F.sha2("content", 256)), end=F.length("content")
            )
            digests = materialize(texts.select(*_HASH_MULTIPLIER, *digest_cols))
            duplicates = materialize(_find_duplicate_text_spans(digests))
            originals = join_skewed(
                texts, broadcast_if_fits(duplicates), _HASH_MULTIPLIER, "left_anti"
            )
            shared_anchors = materialize(
                self._shared_anchors(
                    originals, digests.agg(sum_or_zero("end")).first()[0]
                )
            )
            candidates = join_skewed(texts, shared_anchors, ["doc_id"])
            spans = self._repeated_spans(
                materialize(candidates.mapInArrow(self._segments, _SEGMENTS_SCHEMA)),
                materialize,
            )
            merged_spans = merge_spans(F.collect_list(F.struct("start", "end"))).alias(
                "runs"
            )
            removed = checkpoint_as_table(
                union_all([spans, duplicates])
                .groupBy(*_HASH_MULTIPLIER)
                .agg(merged_spans)
            )
        df = join_skewed(df, removed, _HASH_MULTIPLIER, "left")
        df = df.withColumn("removed", prevent_inlining(F.coalesce("runs", F.array())))
        return restore_input_columns(
            df, "removed", kept=_remove_byte_ranges(F.col("content"), F.col("removed"))
        )

    def _shared_anchors(self, texts: DataFrame, total_bytes: int) -> DataFrame:
        """Return, for each ``doc_id``, the ``anchors`` that also occur in another row."""
        num_partitions = total_bytes // TEXT_BYTES_PER_PILE + 1
        by_anchor = Piles.at_least(
            num_partitions,
            lambda batch: batch["anchor"] ^ batch["settled"] * batch["doc_id"],
        )
        by_document = Piles.at_least(num_partitions, lambda batch: batch["doc_id"])
        occurrences = texts.select("doc_id", "content").mapInArrow(
            lambda batches: map(by_anchor.send, self._sightings(batches)),
            f"{_PACKS_SCHEMA}, settled array<boolean>",
        )
        shared = by_anchor.process(
            occurrences,
            lambda batch: pa.table(by_document.send(_shared(batch))),
            _PACKS_SCHEMA,
        )
        return by_document.process(
            shared, _group_anchors_by_document, "doc_id bigint, anchors array<bigint>"
        )

    def _repeated_spans(
        self, segments: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the spans covered by ``min_bytes``-long substrings that occur in an earlier document.

        Skewed buckets are salted and sorted in slices. The earliest occurrences in each slice carry over
        to the next iteration, where they are bucketed by a hash of their full content. This repeats until
        any bucket that is still skewed contains only one document.
        """
        spans = []
        while num_segments := segments.count():
            num_slices = F.ceil(F.count("*") / self.segments_per_sort).alias("slices")
            is_single_doc = (F.min("doc_id") == F.max("doc_id")).alias("is_decided")
            skewed_buckets = materialize(
                segments.groupBy("anchor")
                .agg(num_slices, is_single_doc)
                .filter("slices > 1")
            )
            skewed_buckets = broadcast_if_fits(skewed_buckets)
            salt = F.pmod(
                F.xxhash64("doc_id", "text_hash", "start", F.lit(len(spans))),
                F.col("slices"),
            )
            unresolved = join_skewed(
                segments, skewed_buckets, ["anchor"], "left"
            ).filter("is_decided IS NOT TRUE")
            salted = unresolved.select(
                F.pmod(
                    F.xxhash64("anchor", salt),
                    num_segments // self.segments_per_sort + 1,
                ).alias("sort"),
                F.hash("anchor").alias("bucket"),
                F.col("slices").isNotNull().alias("is_sliced"),
                *segments.drop("anchor").columns,
            )
            results = materialize(
                salted.groupBy("sort").applyInArrow(
                    lambda group: self._judge(group), _REPEATED_RANGES_SCHEMA
                )
            )
            spans.append(results.filter(F.col("content").isNull()))
            first_occurrences = (
                results.filter(F.col("content").isNotNull()).drop("end").distinct()
            )
            segments = first_occurrences.withColumn("anchor", F.xxhash64("content"))
        return union_all(spans) if spans else segments.withColumn("end", F.col("start"))

    def _sightings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        """Yield the distinct anchors of each text.

        The third and later occurrences of an anchor in a chunk are marked ``settled``: already known to be
        shared. They need no co-location and can go to any partition, so frequent anchors do not cause skew.
        """
        for batch in batches:
            for chunk in iter_chunks(batch["content"], CHUNK_BYTES):
                text_anchors = [
                    np.sort(self._anchored_runs(text)[0])
                    for text in encode_utf8(batch["content"][chunk])
                ]
                text_anchors = [
                    anchors[find_run_starts(anchors)] for anchors in text_anchors
                ]
                doc_ids = np.repeat(
                    batch["doc_id"][chunk].to_numpy(),
                    [len(anchors) for anchors in text_anchors],
                )
                anchors = np.concatenate(text_anchors)
                order = np.argsort(anchors)
                is_known_shared = np.zeros(len(anchors), bool)
                is_known_shared[order[2:]] = anchors[order[2:]] == anchors[order[:-2]]
                yield {"anchor": anchors, "doc_id": doc_ids, "settled": is_known_shared}

    def _segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract each run of suffixes with a shared anchor, including all bytes needed to compare them."""
        for batch in batches:
            for chunk in iter_chunks(batch["content"], CHUNK_BYTES):
                rows, runs_by_text, contents = batch[chunk], [], []
                for text, shared in zip(encode_utf8(rows["content"]), rows["anchors"]):
                    runs, shared = self._anchored_runs(text), np.sort(
                        shared.values.to_numpy()
                    )
                    runs = runs[
                        :,
                        shared.take(np.searchsorted(shared, runs[0]), mode="clip")
                        == runs[0],
                    ]
                    runs_by_text.append(runs)
                    contents += [
                        text[start : end + self.min_bytes - 1]
                        for start, end in zip(*runs[1:].tolist())
                    ]
                row_indices = np.repeat(
                    np.arange(len(runs_by_text)),
                    [runs.shape[1] for runs in runs_by_text],
                )
                anchors, starts, _ = np.hstack(runs_by_text)
                yield pa.record_batch(
                    {
                        "anchor": anchors,
                        "doc_id": rows["doc_id"].take(row_indices),
                        "text_hash": rows["text_hash"].take(row_indices),
                        "start": starts.astype(np.int32),
                        "content": pa.array(contents, pa.binary()),
                    }
                )

    def _anchored_runs(self, text: bytes) -> np.ndarray:
        """Return a 3 x N array of the anchor, start and exclusive end of each run of suffix offsets."""
        runs = []
        for offset in range(0, len(text) - self.min_bytes + 1, BLOCK_BYTES):
            anchors = _compute_anchors(
                text[offset : offset + BLOCK_BYTES + self.min_bytes - 1], self.min_bytes
            )
            bounds = np.append(find_run_starts(anchors), len(anchors))
            if (bounds[1:] - bounds[:-1]).max() > MAX_SEGMENT_SUFFIXES:
                bounds = np.union1d(
                    bounds, np.arange(0, len(anchors), MAX_SEGMENT_SUFFIXES)
                )
            runs.append(
                np.array(
                    [anchors[bounds[:-1]], offset + bounds[:-1], offset + bounds[1:]]
                )
            )
        return np.concatenate(runs, axis=1)

    def _judge(self, segments: pa.Table) -> pa.Table:
        """Sort the suffixes in a group of buckets and return the spans to remove, with null ``content``.

        The earliest occurrences in each slice of a skewed bucket are also returned, with ``content`` set.
        """
        encoded = segments["content"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = pc.binary_length(encoded.dictionary).to_numpy()
        data = b"".join(encoded.dictionary.to_numpy(zero_copy_only=False))
        num_suffixes = sizes - self.min_bytes + 1
        buckets = np.empty(len(sizes), np.int64)
        buckets[codes] = np.unique(segments["bucket"].to_numpy(), return_inverse=True)[
            1
        ]
        suffix_starts = np.repeat(
            np.cumsum(sizes) - sizes, num_suffixes
        ) + concat_ranges(num_suffixes)
        ranks = compute_suffix_ranks(
            data, suffix_starts, np.repeat(buckets, num_suffixes), self.min_bytes
        )

        # Only distinct segments were sorted, so map their suffix ranks back to every duplicate segment.
        segment_ids = np.repeat(np.arange(len(codes)), num_suffixes[codes])
        offsets = concat_ranges(num_suffixes[codes])
        suffix_ids = (np.cumsum(num_suffixes) - num_suffixes)[codes][
            segment_ids
        ] + offsets
        ranks = ranks[suffix_ids]
        doc_ids = segments["doc_id"].to_numpy()[segment_ids]
        min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_repeat = doc_ids > min_doc_ids[ranks]

        def build_spans(
            first_idx: np.ndarray, last_idx: np.ndarray, content: pa.Array
        ) -> pa.Table:
            starts = segments["start"].to_numpy()[segment_ids[first_idx]]
            return (
                segments.select(["doc_id", "text_hash"])
                .take(segment_ids[first_idx])
                .append_column(
                    "start", pa.array(starts + offsets[first_idx], pa.int32())
                )
                .append_column(
                    "end",
                    pa.array(starts + offsets[last_idx] + self.min_bytes, pa.int32()),
                )
                .append_column("content", content)
            )

        first_idx = find_run_starts(2 * segment_ids + is_repeat)
        last_idx = np.append(first_idx[1:], len(segment_ids)) - 1
        first_idx, last_idx = (
            first_idx[is_repeat[first_idx]],
            last_idx[is_repeat[first_idx]],
        )
        pending_idx = np.flatnonzero(
            ~is_repeat & segments["is_sliced"].to_numpy()[segment_ids]
        )
        contents = [
            data[start : start + self.min_bytes]
            for start in suffix_starts[suffix_ids[pending_idx]].tolist()
        ]
        removed = build_spans(
            first_idx, last_idx, pa.nulls(len(first_idx), pa.binary())
        )
        return pa.concat_tables(
            [
                removed,
                build_spans(pending_idx, pending_idx, pa.array(contents, pa.binary())),
            ]
        )


def _find_duplicate_text_spans(digests: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document, as all its suffixes repeat."""
    id_bounds = digests.groupBy("digest").agg(
        *alias_columns(first=F.min("doc_id"), last=F.max("doc_id"))
    )
    duplicates = join_skewed(
        digests, id_bounds.filter("first < last"), ["digest"]
    ).filter("first < doc_id")
    return duplicates.select(
        *_HASH_MULTIPLIER, F.lit(0).alias("start"), "end"
    ).distinct()


def _shared(sightings: Records) -> Records:
    order = np.argsort(sightings["anchor"])
    duplicate_idx = np.flatnonzero(np.diff(sightings["anchor"][order]) == 0)
    is_shared = sightings["settled"].copy()
    is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    return {name: sightings[name][is_shared] for name in ("anchor", "doc_id")}


def _group_anchors_by_document(sightings: Records) -> pa.Table:
    order = np.argsort(sightings["doc_id"])
    group_starts = find_run_starts(sightings["doc_id"][order])
    anchor_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(order)), sightings["anchor"][order]
    )
    return pa.table(
        {"doc_id": sightings["doc_id"][order[group_starts]], "anchors": anchor_lists}
    )


def _compute_anchors(text: bytes, length: int) -> np.ndarray:
    """Return the minimum n-gram hash (minimizer) of each ``length``-byte window, with n about ``length / 2``."""
    ngram_bytes = max(1, length // 2 // DIGIT_BYTES) * DIGIT_BYTES
    hashes = np.zeros(len(text) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, DIGIT_BYTES):
        hashes ^= np.ndarray(len(hashes), "<u8", text, offset, strides=1)
        hashes *= _MIXER
        hashes ^= hashes >> np.uint64(29)
    window_size = 1
    target_size = length - ngram_bytes + 1
    while window_size < target_size:
        shift = min(window_size, target_size - window_size)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        window_size = window_size + shift
    return hashes.view(np.int64)


def _remove_byte_ranges(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. ``array_join`` requires strings, but the round-trip cast is lossless."""
    fragments = F.transform(
        between(spans, F.length(content)),
        lambda gap: F.substring(
            content, gap["start"] + 1, gap["end"] - gap["start"]
        ).cast("string"),
    )
    return F.array_join(fragments, "").cast("binary")
