"""Jobs that run each operator with its production settings on all documents in a corpus folder.

Each job returns one audit row per document or chunk, with counts, flags and digests of the operator's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.values import alias_columns
from tracelake.llm import packing, sharding
from tracelake.llm.corpus import Corpus, text_or_empty
from tracelake.llm.decontamination import Decontaminator
from tracelake.llm.licenses import UNKNOWN, LicenseScanner
from tracelake.llm.pii import PiiDetector
from tracelake.llm.quality_classifier import QualityTrainer
from tracelake.llm.quality_rules import REPETITIVE, TOO_SHORT, Cascade
from tracelake.llm.repeated_passages import RepeatedPassageRemover
from tracelake.llm.simhash import SimHash
from tracelake.llm.tokenization import tokenize_and_chunk, get_tokenizer_path
from tracelake.llm.toxicity import ToxicityModel, ToxicityTrainer
from tracelake.llm.training import Fold

QUALITY_HELD_OUT = Fold(modulus=4, remainder=2)
QUALITY_THRESHOLD = 0.7
TOXICITY_HELD_OUT = Fold(modulus=5, remainder=0)
TOXICITY_THRESHOLD = 0.5
DEFAULT_SIMHASH = SimHash(shingle_words=4, max_distance=4)
NUM_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2_048


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that pass strict validation."""
    docs = Corpus(spark, data_dir).documents
    validated_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    scanned = PiiDetector.fit(docs).find(docs)
    return scanned.select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        *alias_columns(
            base_sha256=F.sha2(format_spans(validated_spans), 256),
            spans=format_spans("pii_spans"),
        ),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails the base rules, and whether it passes all rules."""
    docs = Corpus(spark, data_dir).documents
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = TOO_SHORT.rejects(F.col) | REPETITIVE.rejects(F.col)
    evaluated = Cascade(reported=metrics).tuned_to(docs).apply(docs)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components = DEFAULT_SIMHASH.components(Corpus(spark, data_dir).documents)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document, holding out a quarter of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    model = QualityTrainer().fit(
        corpus.documents, corpus.labels("quality").filter(~QUALITY_HELD_OUT.holds())
    )
    return _select_predictions(
        model.score(corpus.documents), QUALITY_HELD_OUT, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score each document, holding out a fifth of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    return _select_predictions(
        train_toxicity_model(corpus).score(corpus.documents),
        TOXICITY_HELD_OUT,
        TOXICITY_THRESHOLD,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication counts and a digest of the remaining text.

    A passage is removed if it repeats at least 50 bytes of an earlier document.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    cleaned = RepeatedPassageRemover(min_bytes=50).remove(
        Corpus(spark, data_dir).documents
    )
    return cleaned.select(
        "doc_id",
        *alias_columns(
            n_bytes=n_bytes,
            n_removed=n_bytes - F.length("kept"),
            n_spans=F.size("removed").cast("bigint"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, with a count and digest of the matched items."""
    corpus = Corpus(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    scanned = Decontaminator(corpus.benchmark).scan(corpus.documents)
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("bigint"),
            items_sha256=F.sha2(item_ids_csv, 256),
        ),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    sharded = sharding.assign_shards(
        Corpus(spark, data_dir).documents.select("doc_id", "text"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        *alias_columns(
            size=F.octet_length(text_or_empty()).cast("bigint") + 1,
            text_crc32=F.crc32(text_or_empty()),
            law=F.lit("rows"),
        ),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, detected families, and highest notice confidence and similarity."""
    docs = Corpus(spark, data_dir).documents
    families = F.sort_array(F.array_distinct(F.array_remove("notices.family", UNKNOWN)))
    scanned = LicenseScanner.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *alias_columns(
            license=F.coalesce("license", F.lit("none")),
            families=F.array_join(families, ","),
            n_notices=F.size("notices").cast("bigint"),
            confidence=F.array_max("notices.confidence"),
            similarity=F.array_max("notices.similarity"),
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = token_pieces(Corpus(spark, data_dir).documents).drop("token_ids")
    return packing.pack(chunks, SEQUENCE_TOKENS)


def train_toxicity_model(corpus: Corpus) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out fold."""
    return ToxicityTrainer().fit(
        corpus.documents, corpus.labels("toxic").filter(~TOXICITY_HELD_OUT.holds())
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with the production tokenizer, adding a CRC-32 of each chunk's token ids."""
    path = get_tokenizer_path(TOKENIZER)
    chunks = tokenize_and_chunk(
        docs.select("doc_id", "text"), path, SEQUENCE_TOKENS, END_ID, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _select_predictions(
    scored: DataFrame, held_out: Fold, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
