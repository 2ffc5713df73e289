import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm.batches import Words
from ledgerstar.llm.frames import bounded_sample
from ledgerstar.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from ledgerstar.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    generate_text,
    table,
)

# Use ten synthetic languages so that the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{letter}": " ".join(letter + vowel for vowel in "aeiou")
    for letter in "bdfgkmpstz"
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(4)
    ]
    rows += [(9, generate_text(9, 200, SYLLABLES["lz"]), "lz")]
    rows += [(10, "Привет мир", None), (11, None, "lz"), (12, "123", "digits")]
    return fit_language_model(make_documents(spark, rows, ", lang string"))


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (doc_id, generate_text(50, 8, syllables))
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    rows.append(
        (
            10,
            f"{generate_text(1, 20_000, SYLLABLES['lb'])} {generate_text(2, 30_000, SYLLABLES['lt'])}",
        )
    )
    predictions = sorted(
        identify_languages(make_documents(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "lt"]
    assert all(0.5 < row.score <= 1 and not row.rejected for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + ½ = … \u0301"), (2, "Привет мир")]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(expected)
    assert (2, "lz", 0.0, True) in predictions
    assert model.predict(pa.array([""]))["lang_pred"].to_pylist() == ["und"]


def test_drops_rejected_documents_and_preserves_others(spark, model, like_a_cluster):
    text = generate_text(7, 30, SYLLABLES["lm"])
    valid_rows = [(1, text), (1, text), (None, text)]
    docs_df = make_documents(
        spark, [*valid_rows, (1, "Привет мир"), (None, None), (3, "")]
    )
    assert to_multiset(drop_unidentified(docs_df, model)) == to_multiset(
        make_documents(spark, valid_rows)
    )


def test_corrects_for_false_positives_in_overloaded_filter():
    overloaded_model = LanguageModel.of(
        ["noise"], [np.random.default_rng(1).integers(0, 1 << 32, 600_000, np.uint32)]
    )
    letters = " ".join(
        "abcdefghijklmnopqrstuvwxyzабвгдежзиклмнопрстуфхцчшαβγδεζηθικλμνξπρστ"
    )
    assert overloaded_model.false_positive_rates[0] > 0.5
    assert (
        overloaded_model.shares(Words.of(pa.array([generate_text(1, 5000, letters)])))[
            0, 0
        ]
        < 0.1
    )


def test_sample_is_bounded_per_group_and_deduplicated(spark):
    rows = [
        *((doc_id, "text", "hot") for doc_id in range(500)),
        *[(1, "copy", "rare")] * 9,
        (2, "text", None),
    ]
    docs_df = make_documents(spark, rows, ", lang string").select(
        "doc_id", "text", "lang"
    )
    assert to_multiset(
        bounded_sample(docs_df, 20, per="lang").groupBy("lang").count()
    ) == to_multiset([("hot", 20), ("rare", 1)])
    assert bounded_sample(docs_df, 20).count() == 20


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_df = make_documents(spark, [], ", lang string")
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        make_documents(spark, [(1, "text"), (2, "42")]), model
    )
    assert sorted(predictions_df.collect()) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]


def test_held_out_documents_are_identified(spark, medium_source):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(medium_source, "documents")}
    predictions = document_languages(spark, medium_source).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert not any(row.rejected for row in predictions)
