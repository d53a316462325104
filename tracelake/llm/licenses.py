"""Detect license notices in documents using a paragraph classifier and native column expressions.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's license family.
It is trained on family templates augmented with word dropout and corpus text, plus an unknown class of
ordinary paragraphs, hard negatives and other licenses. Held-out examples calibrate the probabilities and
the confidence threshold below which a paragraph is labeled unknown. A prediction is accepted only if the
paragraph also contains most of one of that family's templates.

Null or empty text has no notices, and long text is not truncated. Duplicate rows and rows without an id
are classified by their text. Other columns are preserved, and empty input produces empty output.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import prevent_inlining, let
from tracelake.llm import license_templates as templates
from tracelake.llm.corpus import (
    literal_table,
    restore_input_columns,
    stash_input_columns,
    text_digest,
    text_or_empty,
)
from tracelake.llm.expressions import map_windows, indices, find_matches, array_sum
from tracelake.llm.license_templates import FAMILIES, LicenseFamily
from tracelake.operators.keyed import broadcast_if_small, join_skewed
from tracelake.session import checkpoint, checkpoint_as_table

UNKNOWN = "unknown"
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
VARIANTS_OF_GRANTS, VARIANTS_OF_PASSAGES = 6, 40
NOISE_WORDS = 40
_SEEDS_SCHEMA = "label int, text string, variants int"
# A line break ends a paragraph, unless it only wraps a long line in the middle of a sentence.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<![^\n]{50}[\p{L},]\r?\n))"
_CUE_PATTERN = "|".join(
    r"\s+".join(map(re.escape, cue.split())) for cue in templates.CUES
)


@dataclass(frozen=True)
class LicenseScanner:
    """A trained paragraph classifier and the templates used to verify its predictions.

    Attributes:
        weights: per-n-gram weights for the unknown class, followed by each family. The vocabulary size
            is bounded by the templates.
        min_confidence: minimum probability required to predict a family.
        min_similarity: minimum fraction of a template's n-grams that must match to accept a prediction.
    """

    families: Sequence[LicenseFamily]
    weights: Sequence[tuple[str, list[float]]]
    intercepts: Sequence[float]
    temperature: float = 1.0
    min_confidence: float = 0.5
    min_similarity: float = 0.8

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Sequence[LicenseFamily] = FAMILIES,
        max_background_paragraphs: int = 500,
        false_positive_rate: float = 0.01,
    ) -> "LicenseScanner":
        """Train and calibrate a scanner. The corpus may be empty.

        Args:
            max_background_paragraphs: maximum number of corpus paragraphs to sample as negative examples.
            false_positive_rate: maximum fraction of held-out unknown examples that may reach the
                confidence threshold.
        """
        examples_df = checkpoint(
            _build_training_examples(docs, families, max_background_paragraphs)
        )
        seed_ngrams_df = _build_seed_sentences(docs, families).select(
            F.explode(_extract_ngrams(_tokenize(F.col("text")))).alias("gram")
        )
        vocabulary = seed_ngrams_df.agg(F.sort_array(F.collect_set("gram"))).first()[0]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=60
        )
        model = regression.fit(vectorizer.transform(examples_df.filter("NOT held_out")))
        weights = list(zip(vocabulary, model.coefficientMatrix.toArray().T.tolist()))
        scanner = cls(families, weights, model.interceptVector.toArray().tolist())
        return scanner._calibrated(examples_df.filter("held_out"), false_positive_rate)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``notices`` and ``license``, the family of the highest-confidence notice.

        A notice is a paragraph containing licensing keywords. It has a ``paragraph`` index, a ``family``,
        the ``confidence`` in the most likely family and the ``similarity`` to that family's closest
        template. A notice below either threshold is ``unknown``. Without notices, ``license`` is null.
        """
        df = stash_input_columns(docs, text=text_or_empty(), digest=text_digest())
        paragraphs_df = checkpoint_as_table(
            df.filter(_has_cue(F.col("text")))
            .select(
                "digest",
                F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
                    "paragraph", "text"
                ),
            )
            .filter(_has_cue(F.col("text")))
            .withColumn("id", text_digest())
        )
        distinct_df = paragraphs_df.select("id", "text").distinct()
        predictions_df = self.classify(
            distinct_df.select(
                "id", _extract_ngrams(_tokenize(F.col("text"))).alias("grams")
            )
        )
        notice = F.struct("paragraph", "family", "confidence", "similarity")
        ranking_key = F.struct(F.col("family") != UNKNOWN, "confidence", "family")
        notices_df = (
            join_skewed(
                paragraphs_df.drop("text"), broadcast_if_small(predictions_df), ["id"]
            )
            .groupBy("digest")
            .agg(
                F.sort_array(F.collect_set(notice)).alias("notices"),
                F.max(ranking_key)["family"].alias("license"),
            )
        )
        df = join_skewed(
            df.drop("text"), broadcast_if_small(notices_df), ["digest"], "left"
        )
        return restore_input_columns(
            df, "license", notices=F.coalesce("notices", F.array())
        )

    def classify(self, paragraphs_df: DataFrame) -> DataFrame:
        """Return ``family``, ``confidence`` and ``similarity`` for each ``id``, given its distinct ``grams``."""
        family_names = F.lit([family.name for family in self.families])
        family_probs = F.slice(
            _softmax(F.col("logits"), self.temperature), 2, len(self.families)
        )
        predictions_df = self._logits(paragraphs_df).select(
            "id", prevent_inlining(family_probs).alias("known")
        )
        predictions_df = predictions_df.select(
            "id",
            F.element_at(
                family_names,
                F.array_position("known", F.array_max("known")).cast("int"),
            ).alias("family"),
            F.round(F.array_max("known"), 6).alias("confidence"),
        )
        scored_df = predictions_df.join(
            self._similarities(paragraphs_df), ["id", "family"], "left"
        ).fillna(0)
        meets_thresholds = (F.col("confidence") >= self.min_confidence) & (
            F.col("similarity") >= self.min_similarity
        )
        return scored_df.withColumn(
            "family", F.when(meets_thresholds, F.col("family")).otherwise(UNKNOWN)
        )

    def _logits(self, paragraphs_df: DataFrame) -> DataFrame:
        """Replace ``grams`` with per-class ``logits``, computed as sparse dot products plus intercepts."""
        weights_df = literal_table(
            paragraphs_df.sparkSession,
            self.weights,
            "gram string, weights array<double>",
        )
        logits = [
            intercept + F.coalesce(F.sum(F.col("weights")[i]), F.lit(0))
            for i, intercept in enumerate(self.intercepts)
        ]
        return (
            paragraphs_df.withColumn("gram", F.explode_outer("grams"))
            .join(F.broadcast(weights_df), "gram", "left")
            .groupBy(*paragraphs_df.drop("grams").columns)
            .agg(F.array(*logits).alias("logits"))
        )

    def _similarities(self, paragraphs_df: DataFrame) -> DataFrame:
        template_rows = [
            (family.name, text)
            for family in self.families
            for text in (*family.names, *family.passages)
        ]
        template_ngrams_df = (
            literal_table(
                paragraphs_df.sparkSession,
                template_rows,
                "family string, template string",
            )
            .withColumn("grams", _extract_ngrams(_tokenize(F.col("template"))))
            .select(
                "family",
                "template",
                F.size("grams").alias("size"),
                F.explode("grams").alias("gram"),
            )
        )
        return (
            paragraphs_df.select("id", F.explode("grams").alias("gram"))
            .join(F.broadcast(template_ngrams_df), "gram")
            .groupBy("id", "family", "template", "size")
            .count()
            .groupBy("id", "family")
            .agg(F.max(F.col("count") / F.col("size")).alias("similarity"))
        )

    def _calibrated(
        self, held_out_df: DataFrame, false_positive_rate: float
    ) -> "LicenseScanner":
        logits_df = checkpoint(self._logits(held_out_df))
        logits = F.col("logits")
        log_likelihoods = [
            F.sum(F.log(_softmax(logits, t)[F.col("label")])) for t in TEMPERATURES
        ]
        _, temperature = max(zip(logits_df.agg(*log_likelihoods).first(), TEMPERATURES))
        confidence = F.array_max(
            F.slice(_softmax(logits, temperature), 2, len(self.families))
        )
        threshold = (
            logits_df.filter("label = 0")
            .agg(F.percentile(confidence, 1 - false_positive_rate))
            .first()[0]
        )
        return replace(
            self,
            temperature=temperature,
            min_confidence=max(threshold, self.min_confidence),
        )


def _build_seed_sentences(
    docs: DataFrame, families: Sequence[LicenseFamily]
) -> DataFrame:
    """Return the seed sentences, each with its class label and the number of variants to generate."""
    unknown_family = LicenseFamily(
        UNKNOWN, templates.OTHER_LICENSE_NAMES, templates.HARD_NEGATIVES
    )
    seeds = []
    for label, family in enumerate([unknown_family, *families]):
        grants = [
            grant.format(name)
            for name in family.names
            for grant in templates.GRANT_TEMPLATES
        ]
        seeds += [(label, grant, VARIANTS_OF_GRANTS) for grant in grants]
        seeds += [(label, passage, VARIANTS_OF_PASSAGES) for passage in family.passages]
    return literal_table(docs.sparkSession, seeds, _SEEDS_SCHEMA)


def _build_training_examples(
    docs: DataFrame, families: Sequence[LicenseFamily], max_background_paragraphs: int
) -> DataFrame:
    """Return augmented seeds and sampled corpus paragraphs in one partition, with about 20% ``held_out``."""
    leading_words = F.substring_index(
        F.substring_index(text_or_empty(), "\n", 1), " ", NOISE_WORDS
    )
    sample_df = docs.select(
        F.left(leading_words, F.lit(20 * NOISE_WORDS)).alias("text")
    ).orderBy(F.xxhash64("text"))
    sample_df = sample_df.limit(max_background_paragraphs).filter(
        ~_has_cue(F.col("text"))
    )
    background_texts = sorted({"", *(row.text for row in sample_df.collect())})

    def choose_by_hash(choices: Sequence[str], salt: str) -> Column:
        choices_array = F.split(F.lit("\n".join(choices)), "\n")
        return choices_array[F.pmod(F.xxhash64("id", F.lit(salt)), len(choices))]

    def apply_word_dropout(words: Column) -> Column:
        return F.filter(
            words,
            lambda _, i: (F.size(words) < 20) | (F.pmod(F.xxhash64("id", i), 8) > 0),
        )

    negatives_df = literal_table(
        docs.sparkSession, [(0, text, 1) for text in background_texts], _SEEDS_SCHEMA
    )
    noise = F.when(
        F.col("variant") % 2 == 1, choose_by_hash(background_texts, "noise")
    ).otherwise("")
    version = choose_by_hash(templates.VERSIONS, "version")
    words = F.concat(
        _tokenize(noise),
        let(_tokenize(F.col("text")), apply_word_dropout),
        _tokenize(version),
    )
    return (
        _build_seed_sentences(docs, families)
        .union(negatives_df)
        .withColumn("variant", F.explode(indices(F.col("variants"))))
        .withColumn("id", F.xxhash64("label", "text", "variant"))
        .select(
            "id",
            "label",
            (F.pmod("id", F.lit(5)) == 0).alias("held_out"),
            _extract_ngrams(words).alias("grams"),
        )
        .coalesce(1)
    )


def _has_cue(text: Column) -> Column:
    # Prefilter by substring so that nearly all texts skip the much slower regex.
    keywords = F.lit(sorted({max(cue.split(), key=len) for cue in templates.CUES}))
    return let(
        F.lower(text),
        lambda lowered: F.exists(keywords, lambda cue: lowered.contains(cue))
        & lowered.rlike(_CUE_PATTERN),
    )


def _tokenize(text: Column) -> Column:
    return find_matches(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[\p{L}\p{N}]+"
    )


def _extract_ngrams(words: Column) -> Column:
    return let(
        words,
        lambda tokens: F.array_union(
            tokens, map_windows(tokens, 2, lambda pair: F.array_join(pair, " "))
        ),
    )


def _softmax(logits: Column, temperature: float) -> Column:
    exp_logits = F.transform(
        logits, lambda logit: F.exp((logit - F.array_max(logits)) / temperature)
    )
    return let(
        exp_logits,
        lambda values: F.transform(values, lambda x: x / array_sum(values, "double")),
    )
