"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import os
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelake.functions.values import let
from tracelake.llm.batches import iter_chunks
from tracelake.llm.corpus import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from tracelake.llm.expressions import indices

ID_BYTES = 4
CHUNK_BYTES = 4 << 20
MAX_CACHED_WORDS = 500_000
_TRAILING_PUNCTUATION = ".,;:!?"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per chunk, replacing ``text`` with ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so an empty document has one token. Only documents longer than
    ``capacity`` tokens are split, into full chunks and a remainder. ``token_ids`` holds little-endian unsigned
    32-bit integers.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file. It is broadcast, so executors need no local copy.
        by_word: encode each distinct word once, which is several times faster. The ids are the same if
            the tokenizer drops whitespace and never merges letters with other characters.
    """
    encode = _make_tokenizer_udf(docs.sparkSession, tokenizer_path, by_word)
    ids = F.concat(encode(text_or_empty()), F.lit(_pack_token_ids([end_id])))
    chunks = stash_input_columns(docs, ids=ids).select(
        "*", F.posexplode(_split_into_chunks(F.col("ids"), capacity * ID_BYTES))
    )
    return restore_input_columns(
        chunks,
        piece=F.col("pos"),
        start=F.col("pos").cast("bigint") * capacity,
        length=(F.length("col") / ID_BYTES).cast("bigint"),
        token_ids=F.col("col"),
    ).drop("text")


def _split_into_chunks(data: Column, chunk_bytes: int) -> Column:
    def split_bytes(content: Column) -> Column:
        num_chunks = F.ceil(F.length(content) / chunk_bytes).cast("int")
        return F.transform(
            indices(num_chunks),
            lambda i: F.substring(content, i * chunk_bytes + 1, chunk_bytes),
        )

    return let(data, split_bytes)


def _make_tokenizer_udf(spark: SparkSession, tokenizer_path: str, by_word: bool):
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @F.arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = (_WordEncoder if by_word else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json.value)
        )
        for texts in batches:
            for chunk in iter_chunks(texts, CHUNK_BYTES):
                yield encoder.encode(texts[chunk])

    return encode_batches


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _TextEncoder:
    """Encode each text with a single tokenizer call, without truncation or padding."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.whole, texts.to_pylist()), pa.binary())

    def whole(self, text: str) -> bytes:
        return _pack_token_ids(
            self.tokenizer.encode(text, add_special_tokens=False).ids
        )


class _WordEncoder(_TextEncoder):
    """Encode and cache distinct words, then concatenate their token ids for each text.

    Words made only of Latin letters need no splitting and can be normalized per character. They go directly
    to the tokenizer's model, after a lookup table maps each letter to its normalized, pre-tokenized form.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self.tokenize = tokenizer.model.tokenize
        self.letters = frozenset(_LATIN_LETTERS)
        self.spelling = {
            ord(letter): self._spelled(letter) for letter in _LATIN_LETTERS
        }
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = pa.array(
            map(self._word, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def _word(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is not None:
            return ids
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if not (stem and self.letters.issuperset(stem)):
            ids = self.whole(word)
        elif stem != word:
            return self._word(stem) + self._word(word[len(stem) :])
        else:
            ids = _pack_token_ids(
                [token.id for token in self.tokenize(word.translate(self.spelling))]
            )
        self.known[word] = ids
        return ids

    def _spelled(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter
