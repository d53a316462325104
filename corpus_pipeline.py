"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the full output of the previous stage, and the corpus directory. All stages
but the last preserve the input columns. Null text is treated as empty, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import jobs, packing
from tracelake.llm.corpus import (
    Corpus,
    get_stashed_column,
    restore_input_columns,
    stash_input_columns,
)
from tracelake.llm.decontamination import Decontaminator
from tracelake.llm.pii import PiiDetector
from tracelake.session import checkpoint_as_table, work_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    scored_df = jobs.train_toxicity_model(Corpus(spark, sf_dir)).score(
        stash_input_columns(docs, text=F.col("text"))
    )
    return restore_input_columns(
        scored_df.filter(F.col("score") < jobs.TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return jobs.DEFAULT_SIMHASH.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the corpus's benchmark."""
    return Decontaminator(Corpus(spark, sf_dir).benchmark).drop_documents(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. Recompute ``n_chars`` where the text changed."""
    redacted_df = PiiDetector.fit(docs).redact(
        stash_input_columns(docs, text=F.col("text"))
    )
    if "n_chars" not in docs.columns:
        return restore_input_columns(redacted_df, "text")
    redacted_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(
        F.col("text") != get_stashed_column("text"), redacted_length
    ).otherwise(get_stashed_column("n_chars"))
    return restore_input_columns(redacted_df, "text", n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids`` and position in a training sequence."""
    return packing.pack(jobs.token_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    *cleaning_stages, (_, final_stage) = STAGES
    with work_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_as_table(final_stage(spark, docs, sf_dir))
