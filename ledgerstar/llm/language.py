"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash
functions and are stored side by side, one bit per language in every slot, so that a few probes
return the mask of all languages that contain an n-gram. The predicted language is the one that
matches the largest fraction of a text's n-grams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from ledgerstar.llm.batches import (
    Columns,
    Words,
    category_mask,
    to_code_points,
    filter_texts,
    map_texts,
)
from ledgerstar.llm.frames import bounded_sample, doc_id, text_or_empty
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import materialized

UNDETERMINED = "und"
LONGEST_NGRAM = 4
DOCUMENTS_PER_LANGUAGE = 2000
MIN_SCORE = 0.3

# Minimum relative frequency of an n-gram within its language. Caps each filter at 200,000 n-grams.
MIN_SHARE = 5e-6
# Exclude n-grams over this many times as frequent in another language, to filter out quotations and loanwords.
MAX_FREQUENCY_RATIO = 8

SLOT_BITS = 20
# One odd multiplier per Bloom filter probe.
PROBE_MULTIPLIERS = tuple(
    np.uint32(multiplier) for multiplier in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
)
_NGRAM_MULTIPLIER = np.uint32(0x01000193)


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and word ids per n-gram length, over lowercased letter runs padded with a boundary on each side."""
    code_points, starts = to_code_points(pc.utf8_lower(vocabulary))
    is_letter = category_mask("L", "M")[code_points]
    symbols = np.where(is_letter, code_points, np.uint32(ord(" ")))
    word_ids = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(code_points))
    )
    hashes = symbols
    inner_letters = np.ones(len(code_points), bool)
    for length in range(1, LONGEST_NGRAM + 1) if len(vocabulary) else ():
        if length > 1:
            hashes = hashes[:-1] * _NGRAM_MULTIPLIER + symbols[length - 1 :]
        if length > 2:
            inner_letters = inner_letters[: len(hashes)] & is_letter[length - 2 : -1]
        is_valid = (
            inner_letters
            if length > 2
            else is_letter[: len(hashes)] | is_letter[length - 1 :]
        )
        yield hashes[is_valid], word_ids[: len(hashes)][is_valid]


def _probe_slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    mixed = hashes ^ (hashes >> np.uint32(15))
    return (
        (mixed * multiplier) >> np.uint32(32 - SLOT_BITS)
        for multiplier in PROBE_MULTIPLIERS
    )


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for ``languages``, most frequent first. Language ``i`` uses bit ``i % 8`` of ``filters[i // 8]``."""

    languages: tuple[str, ...]
    filters: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, languages: Sequence[str], ngrams: Sequence[np.ndarray]
    ) -> "LanguageModel":
        bits = np.zeros((len(languages), 1 << SLOT_BITS), bool)
        for lang_bits, hashes in zip(bits, ngrams):
            for slots in _probe_slots(hashes):
                lang_bits[slots] = True
        return cls(
            tuple(languages),
            np.packbits(bits, axis=0, bitorder="little"),
            bits.mean(axis=1) ** len(PROBE_MULTIPLIERS),
        )

    def shares(self, words: Words) -> np.ndarray:
        """Return the fraction of n-grams matched per language and text, corrected for expected false positives."""
        vocab_size = len(words.vocabulary)
        ngram_counts = np.zeros(vocab_size, np.int64)
        hits = np.zeros((len(self.languages), vocab_size), np.int64)
        for hashes, word_ids in _hash_ngrams(words.vocabulary):
            masks = np.bitwise_and.reduce(
                [self.filters.take(slots, axis=1) for slots in _probe_slots(hashes)]
            )
            ngram_counts += np.bincount(word_ids, minlength=vocab_size)
            for index, lang_hits in enumerate(hits):
                lang_hits += np.bincount(
                    word_ids[masks[index // 8] & (1 << index % 8) > 0],
                    minlength=vocab_size,
                )
        hit_rates = np.stack(
            [words.total(lang_hits) for lang_hits in hits]
        ) / np.maximum(words.total(ngram_counts), 1)
        fp_rates = self.false_positive_rates[:, None]
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)

    def predict(self, texts: pa.Array, min_score: float = MIN_SCORE) -> Columns:
        words = Words.of(texts)
        code_points, starts = to_code_points(words.vocabulary)
        has_letter = (
            words.total(np.logical_or.reduceat(category_mask("L")[code_points], starts))
            > 0
        )
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "rejected": ~has_letter,
            }
        lang_scores = self.shares(words)
        best_indices = np.where(
            has_letter, lang_scores.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        scores = lang_scores.max(axis=0) * has_letter
        return {
            "lang_pred": labels.take(best_indices),
            "score": scores,
            "rejected": ~has_letter | (scores < min_score),
        }


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    languages = []
    ngrams = [np.empty(0, np.int64)]
    counts = [np.empty(0)]
    for language in batch["lang"].unique():
        words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
        word_counts = np.bincount(words.ids)
        for hashes, word_ids in _hash_ngrams(words.vocabulary):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            languages += [language.as_py()] * len(unique_hashes)
            ngrams.append(unique_hashes)
            counts.append(np.bincount(inverse, word_counts[word_ids]))
    return {
        "lang": languages,
        "ngram": np.concatenate(ngrams),
        "uses": np.concatenate(counts),
    }


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the Bloom filters on the full text of at most ``documents_per_language`` documents per label.

    Rows with a null label are ignored, and texts without letters contribute no n-grams. At most
    ``1 / MIN_SHARE`` hashes per language are collected, and the model takes one MB for every eight languages.
    """
    labelled = docs.select(
        doc_id(),
        col(label_col).cast("string").alias("lang"),
        text_or_empty().alias("text"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    sample = bounded_sample(labelled, documents_per_language, per="lang").hint(
        "rebalance"
    )
    counts = map_texts(
        sample.select("lang", "text"),
        _count_ngrams,
        "lang string, ngram bigint, uses double",
    )
    counts = materialized(
        counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    frequent_ngrams = (
        lookup(counts, totals, ["lang"], "inner")
        .withColumn("share", expr("uses / total"))
        .filter(col("share") >= MIN_SHARE)
        .withColumn("rival_share", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") * MAX_FREQUENCY_RATIO >= col("rival_share"))
    )
    profiles = frequent_ngrams.groupBy("lang").agg(
        collect_list("ngram").alias("ngrams")
    )
    profiles = profiles.join(labelled.groupBy("lang").count(), "lang").toArrow()
    profiles = profiles.sort_by([("count", "descending"), ("lang", "ascending")])
    hashes = [
        ngrams.values.to_numpy().astype(np.uint32) for ngrams in profiles["ngrams"]
    ]
    return LanguageModel.of(profiles["lang"].to_pylist(), hashes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each document, based only on its full text.

    The score is the fraction of the text's n-grams found in the language's filter. Ties go to the
    language with more labelled documents, then to the first by name. Texts that are null or have no
    letters are labelled ``und`` with score 0 and rejected. Texts scoring below ``min_score``, such as those
    in an unknown script, are also rejected. A model with no languages labels every text ``und`` but rejects
    only those without letters. No shuffle is required.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], **model.predict(batch["text"], min_score)}

    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return map_texts(
        docs.select(doc_id(), text_or_empty().alias("text")), predict_batch, schema
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents rejected by ``identify_languages``, preserving all columns. Uses a single scan and no join."""
    return filter_texts(
        docs,
        text_or_empty(),
        lambda texts: ~model.predict(texts, min_score)["rejected"],
    )
