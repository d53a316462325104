"""Compare token chunks with direct tokenizer output, and packing with sequential best-fit decreasing."""

import struct
from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.documents import EDGE_CASE_ROWS, generate_text, table
from tracelake.llm import jobs
from tracelake.llm.packing import pack, build_sequences
from tracelake.llm.tokenization import tokenize_and_chunk, get_tokenizer_path

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
DIGEST_COLUMNS = ["doc_id", "piece", "start", "length", "crc32(token_ids)"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(jobs.TOKENIZER)


def assert_packing_efficient(packed, capacity):
    rows = packed.select("offset", "sequence_id", "length").collect()
    sequence_lengths = Counter()
    for offset, sequence_id, length in sorted(rows):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.01
        * brute_force.best_fit_decreasing([row.length for row in rows], capacity)
        + 1
    )


def test_per_word_encoding_matches_full_text_encoding(spark, path):
    rng = Random(0)
    parts = [
        *"aZßÉÿªµ×İΣ日🤔7.,;!?'<| \n\x0b\x1c\x85\xa0\u0301",
        "'s",
        "the",
        "<|endoftext|>",
        "   ",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(3_000)]
    rows += [
        (-code_point, f"{chr(code_point)}a{chr(code_point)}.")
        for code_point in range(1, 0x180)
    ]
    chunks = tokenize_and_chunk(
        table(spark, rows), path, capacity=16, end_id=0, by_word=True
    )
    assert_rows(
        chunks.selectExpr(DIGEST_COLUMNS),
        brute_force.pieces(rows, Tokenizer.from_file(path), 16),
    )


def test_whitespace_preserving_tokenizer_round_trips_through_sequences(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [generate_text(n_words, n_words) for n_words in (0, 3, 5, 9, 70)]
    tokenizer = Tokenizer.from_file(path)
    eos_id = 50_256
    packed = pack(
        tokenize_and_chunk(table(spark, enumerate(texts)), path, 64, eos_id), 64
    )
    sequences_by_id = {
        row.sequence_id: row for row in build_sequences(packed).collect()
    }
    doc_tokens = [[] for _ in texts]
    for chunk in packed.orderBy("piece").collect():
        sequence = sequences_by_id[chunk.sequence_id]
        assert (chunk.offset, chunk.doc_id) in zip(sequence.offsets, sequence.doc_ids)
        doc_tokens[chunk.doc_id] += struct.unpack_from(
            f"<{chunk.length}I", sequence.token_ids, 4 * chunk.offset
        )
    assert [(tokenizer.decode(ids[:-1]), ids[-1]) for ids in doc_tokens] == [
        (text, eos_id) for text in texts
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 256),
        lambda rng: 90,
        lambda rng: rng.choice([1] * 99 + [200]),
        lambda rng: rng.choice([128, 129, 256]),
    ],
    ids=["uniform", "equal", "mostly tiny", "halves and wholes"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, configure, draw):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(0)
    rows = [(n, 0, draw(rng)) for n in range(3_000)]
    packed = pack(table(spark, rows, PIECES_SCHEMA), 256)
    assert_rows(packed.drop("sequence_id", "offset"), rows)
    assert_packing_efficient(packed, 256)


def test_packing_uses_best_fit_regardless_of_partitioning(spark):
    chunks = table(
        spark,
        [(length, 0, length) for length in (55, 60, 70, 80, 29, 28, 19)],
        PIECES_SCHEMA,
    )
    packed = pack(chunks, 100)
    assert_rows(
        packed.filter("offset > 0").select("offset", "length"),
        [(70, 29), (60, 28), (80, 19)],
    )
    assert_rows(pack(chunks.repartition(3), 100), collect_sorted_rows(packed))


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack(table(spark, [(1, 0, length)], PIECES_SCHEMA), 100)


def test_handles_edge_cases_and_empty_input(odd, nothing, path):
    packed = pack(tokenize_and_chunk(odd, path, 2_048, 0, by_word=True), 2_048)
    assert_rows(
        packed.selectExpr(DIGEST_COLUMNS),
        brute_force.pieces(EDGE_CASE_ROWS, Tokenizer.from_file(path), 2_048),
    )
    assert_packing_efficient(packed, 2_048)
    assert_rows(
        packed.select("id", "size", "rank", "row").distinct(),
        [("id", "size", "rank", "row")],
    )
    assert pack(tokenize_and_chunk(nothing, path, 2_048, 0), 2_048).isEmpty()


def test_packed_pieces_job_on_sample_data(spark, data_dir, sample_rows, path):
    packed = jobs.packed_pieces(spark, data_dir)
    expected = brute_force.pieces(sample_rows, Tokenizer.from_file(path), 2_048)
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    assert_packing_efficient(packed, 2_048)
