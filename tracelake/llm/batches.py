"""Runs vectorised code on texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 18


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cuts rows into at least one slice, each with at most ``size`` bytes besides its first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8, with null as no bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def make_text_udf(
    compute: Callable[[list[bytes]], np.ndarray], kind: str
) -> Callable[[Column | str], Column]:
    """A column function of type ``kind``, made of one that gives a number for each of some texts."""

    @F.arrow_udf(kind)
    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [compute(encode_utf8(texts[part])) for part in iter_chunks(texts)]
            )
        )

    return by_chunk


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """0 to ``count - 1`` for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)
