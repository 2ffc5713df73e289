"""Detect licence statements with a paragraph classifier, using built-in Spark functions.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a licence
family or *unknown*. The odds relative to unknown are calibrated on held-out examples. A prediction is
confirmed only if the paragraph also contains most of one of that family's notices.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    explode,
    explode_outer,
    expr,
    from_json,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerstar.llm.frames import (
    bounded_sample,
    select_with_barrier,
    create_literal_df,
    doc_id,
    doc_key,
    let,
    text_or_empty,
)
from ledgerstar.llm.licence_notices import HARD_NEGATIVES, LICENCE_NOTICES, STOP_WORDS
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import materialized

UNKNOWN = "unknown"
BACKGROUND_DOCUMENTS = 200
MAX_UNKNOWN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

_NUM_AUGMENTATIONS = 24
_WORD_DROPOUT_PERCENT = 20
_NUM_RANDOM_NEGATIVES = 2000
_MAX_RANDOM_NEGATIVE_WORDS = 12
_EXAMPLES_PER_TASK = 100_000


def _tokenize_words(text: Column | str) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_bigrams(words: Column) -> Column:
    def make_bigram(first: Column, second: Column) -> Column:
        return when(
            ~(first.isin(*STOP_WORDS) & second.isin(*STOP_WORDS)),
            concat(first, lit(" "), second),
        )

    return array_distinct(
        array_compact(zip_with(words, F.slice(words, 2, size(words)), make_bigram))
    )


def _extract_ngrams(words: Column) -> Column:
    return array_union(
        F.filter(words, lambda word: ~word.isin(*STOP_WORDS)), _extract_bigrams(words)
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``paragraph`` index and ``words``, splitting on newlines not followed by a lowercase letter."""
    split = select_with_barrier(
        docs, doc_key(), F.split(text_or_empty(), r"\n(?![ \t]*\p{Ll})").alias("texts")
    )
    paragraphs = split.select("key", posexplode("texts").alias("paragraph", "text"))
    return select_with_barrier(
        paragraphs, "key", "paragraph", _tokenize_words("text").alias("words")
    )


def _notice_similarity(ngrams: Column, notices: Column) -> Column:
    """Return the highest fraction of any one notice's bigrams contained in ``ngrams``."""
    return array_max(
        transform(
            notices,
            lambda bigrams: size(array_intersect(bigrams, ngrams)) / size(bigrams),
        )
    )


def _log_sum_exp(logits: Column) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + log(
            aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))
        )

    return let(array_max(logits), shifted_log_sum_exp)


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


@dataclass(frozen=True)
class LicenceModel:
    """Log-odds model for each of ``families`` relative to unknown. Its size depends on the notices, not the corpus."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    calibration: tuple[float, float]
    notice_pairs: dict[str, list[list[str]]]


def _generate_random_negatives(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """Sample random sequences of ``words`` as negatives, so licence vocabulary alone doesn't trigger a match."""
    pool = _typed_literal(list(words), "array<string>")

    def sample_word(position: Column) -> Column:
        return pool[pmod(F.hash("id", position), lit(len(words)))]

    positions = sequence(lit(0), col("id") % _MAX_RANDOM_NEGATIVE_WORDS)
    return spark.range(_NUM_RANDOM_NEGATIVES, numPartitions=1).select(
        transform(positions, sample_word).alias("words")
    )


def _build_training_examples(sentences: DataFrame, negatives: DataFrame) -> DataFrame:
    """Combine the original sentences, their word-dropout variants, and ``negatives`` labelled as unknown."""

    def should_keep_word(_: Column, index: Column) -> Column:
        return (col("variant") == 0) | (
            pmod(xxhash64("words", "variant", index), lit(100)) >= _WORD_DROPOUT_PERCENT
        )

    variants = sentences.withColumn(
        "variant", explode(sequence(lit(0), lit(_NUM_AUGMENTATIONS - 1)))
    )
    negatives = negatives.select(lit(UNKNOWN), "words", pmod(F.hash("words"), lit(4)))
    examples = variants.select(
        "family", F.filter("words", should_keep_word).alias("words"), "variant"
    ).union(negatives)
    held_out = expr("variant % 4 = 3").alias("held_out")
    return examples.select(
        "family", _extract_ngrams(col("words")).alias("ngrams"), held_out
    )


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENCE_NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    background_documents: int = BACKGROUND_DOCUMENTS,
) -> LicenceModel:
    """Fit the classifier on ``notices``, using ``hard_negatives`` and background corpus text for the unknown class.

    Background text is the paragraphs of at most ``background_documents`` documents, excluding those similar to
    a notice. A quarter of all examples is held out for calibration. The corpus may be empty.
    """
    labelled = [
        {"family": family, "text": text}
        for family, texts in notices.items()
        for text in texts
    ]
    labelled += [{"family": UNKNOWN, "text": text} for text in hard_negatives]
    sentences = create_literal_df(
        docs.sparkSession, labelled, "family: string, text: string"
    )
    sentences = sentences.select("family", _tokenize_words("text").alias("words"))
    words = col("words")
    seed_rows = sentences.select(
        "*",
        _extract_ngrams(words).alias("ngrams"),
        _extract_bigrams(words).alias("pairs"),
    ).collect()
    vocabulary = sorted({ngram for row in seed_rows for ngram in row.ngrams})
    notice_bigrams = {
        name: [row.pairs for row in seed_rows if row.family == name and row.pairs]
        for name in notices
    }

    sample = bounded_sample(docs.select(doc_id(), "text"), background_documents)
    all_notices = _typed_literal(
        [bigrams for family in notice_bigrams.values() for bigrams in family],
        "array<array<string>>",
    )
    background = _split_paragraphs(sample).filter(
        let(
            _extract_bigrams(words),
            lambda bigrams: _notice_similarity(bigrams, all_notices),
        )
        < 0.5
    )

    # Unknown is the last class.
    families = list(notices)
    label = array_position(lit([*families, UNKNOWN]), col("family")) - 1
    negatives = background.select("words").union(
        _generate_random_negatives(
            docs.sparkSession, [w for row in seed_rows for w in row.words]
        )
    )
    examples = materialized(
        _build_training_examples(sentences, negatives).withColumn("label", label)
    )
    examples = examples.coalesce(1 + examples.count() // _EXAMPLES_PER_TASK)
    examples = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30, tol=1e-3
    )
    classifier = estimator.fit(examples.filter("NOT held_out"))

    logits = vector_to_array("rawPrediction")
    margins = classifier.transform(examples.filter("held_out")).select(
        array_to_vector(
            array(
                _log_sum_exp(F.slice(logits, 1, len(families))) - logits[len(families)]
            )
        ).alias("features"),
        (col("family") != UNKNOWN).cast("double").alias("label"),
    )
    platt = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=15, tol=1e-3
    ).fit(margins)

    weights = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()
    return LicenceModel(
        families,
        (intercepts[:-1] - intercepts[-1]).tolist(),
        dict(zip(vocabulary, (weights[:-1] - weights[-1]).T.tolist())),
        (float(platt.coefficients[0]), platt.intercept),
        notice_bigrams,
    )


def classify_paragraphs(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each paragraph's most likely ``family``, its calibrated ``probability``, and the ``unknown`` probability.

    ``similarity`` compares the paragraph with that family's notices. Paragraphs with no words in the
    model's vocabulary are treated as unknown and omitted. Ties go to the family listed first.
    """
    feature_ids = {ngram: index for index, ngram in enumerate(model.weights)}
    features = (
        {"ngram": ngram, "feature": index} for ngram, index in feature_ids.items()
    )
    features = create_literal_df(
        docs.sparkSession, features, "ngram: string, feature: int"
    )
    unigrams = [ngram for ngram in feature_ids if " " not in ngram]
    weights = _typed_literal(list(model.weights.values()), "array<array<double>>")

    def add_weights(logits: Column, feature: Column) -> Column:
        return zip_with(logits, weights[feature], lambda logit, weight: logit + weight)

    scored = (
        _split_paragraphs(docs)
        .filter(exists("words", lambda word: word.isin(unigrams)))
        .select(
            "key",
            "paragraph",
            explode_outer(_extract_ngrams(col("words"))).alias("ngram"),
        )
        .join(broadcast(features), "ngram")
        .groupBy("key", "paragraph")
        .agg(sort_array(collect_set("feature")).alias("features"))
        .withColumn(
            "logits",
            aggregate(
                "features",
                _typed_literal(model.intercepts, "array<double>"),
                add_weights,
            ),
        )
        .withColumns(
            {"best": array_max("logits"), "margin": _log_sum_exp(col("logits"))}
        )
    )
    slope, intercept = model.calibration
    unknown_prob = 1 / (1 + exp(slope * col("margin") + intercept))
    family = element_at(
        lit(model.families), array_position("logits", col("best")).cast("int")
    )
    notices = {
        name: [
            [feature_ids[bigram] for bigram in bigrams] for bigrams in family_notices
        ]
        for name, family_notices in model.notice_pairs.items()
    }
    notices = _typed_literal(notices, "map<string, array<array<int>>>")[family]
    return select_with_barrier(
        scored,
        "key",
        "paragraph",
        family.alias("family"),
        ((1 - unknown_prob) * exp(col("best") - col("margin"))).alias("probability"),
        unknown_prob.alias("unknown"),
        _notice_similarity(col("features"), notices).alias("similarity"),
    )


def find_licences(
    docs: DataFrame,
    model: LicenceModel,
    max_unknown_prob: float = MAX_UNKNOWN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``licences`` and ``findings`` for each document.

    A finding is a paragraph whose unknown probability is at most ``max_unknown_prob``; it is ``confirmed`` if its
    similarity is at least ``min_similarity``. Findings are in paragraph order. ``licences`` lists the
    confirmed families sorted by name, and ``licence`` is the most likely one, with ties going to the earlier paragraph.
    If none is confirmed, as for null or empty text, it is ``unknown``. Duplicate rows get the same result.
    """
    finding = struct(
        "paragraph",
        "family",
        "probability",
        "similarity",
        (col("similarity") >= min_similarity).alias("confirmed"),
    )
    matches = classify_paragraphs(docs, model).filter(
        col("unknown") <= max_unknown_prob
    )
    matches = matches.groupBy("key").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    findings = coalesce("findings", array())
    confirmed = F.filter(findings, lambda f: f["confirmed"])
    sort_keys = transform(
        confirmed,
        lambda f: struct(
            -f["probability"], f["paragraph"], f["family"].alias("family")
        ),
    )
    return lookup(docs.select(doc_key()), matches, ["key"]).select(
        "key.doc_id",
        coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)).alias("licence"),
        sort_array(array_distinct(confirmed["family"])).alias("licences"),
        findings.alias("findings"),
    )
