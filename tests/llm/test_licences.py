import re

import pytest

from ledgerstar.llm.frames import read_table
from ledgerstar.llm.licences import (
    classify_paragraphs,
    find_licences,
    fit_licence_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    generate_text,
    table,
)
from tests.support import get_executed_plan

# Synthetic statements; none of them appear in the training data.
STATEMENTS = [
    ("mit", "Our parser is released under the MIT licence, see the file beside it."),
    (
        "apache",
        "Copyright 2020 Someone. LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the License).",
    ),
    (
        "gpl",
        "This tool is free software; you can redistribute it and/or modify it under the terms\n"
        "of the GNU General Public License as published by the Free Software Foundation; either version 2.",
    ),
    ("lgpl", "The bindings are licensed under the GNU Lesser General Public License."),
    ("agpl", "The server is licensed under the GNU Affero General Public License."),
    (
        "bsd",
        "The code is distributed under the BSD 3-Clause License, like its predecessor.",
    ),
    ("cc-by-sa", "Photos are licensed under CC BY-SA 3.0."),
    ("cc-by-nc", "Lecture notes, licensed under CC BY-NC 4.0 by their author."),
    ("proprietary", "© 2019 Example Ltd. All Rights Reserved"),
    (
        "unknown",
        "My fishing license ran out, so the public pond is reserved for others.",
    ),
    ("unknown", "Er kam mit dem Zug, mit Hut und mit Stock."),
    ("unknown", "Human rights are for all."),
    ("unknown", "The new version of the program is free for students at MIT."),
]


@pytest.fixture(scope="module")
def model(spark, small_source):
    return fit_licence_model(read_table(spark, small_source, "documents"))


def test_classifies_unseen_statements_and_labels_edge_cases_unknown(spark, model):
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n{text}\n{generate_text(99, 30)}")
        for doc_id, (_, text) in enumerate(STATEMENTS)
    ]
    rows += [
        rows[0],
        (None, STATEMENTS[0][1]),
        (50, f"{generate_text(1, 30_000)}\n{STATEMENTS[0][1]}"),
    ]
    result_df = find_licences(make_documents(spark, rows + EDGE_CASE_ROWS), model)
    expected = [
        *((doc_id, family) for doc_id, (family, _) in enumerate(STATEMENTS)),
        (0, "mit"),
        (None, "mit"),
    ]
    expected += [(50, "mit"), *((doc_id, "unknown") for doc_id, _ in EDGE_CASE_ROWS)]
    assert to_multiset(row[:2] for row in result_df.collect()) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_licence_family_requires_confirming_notice(spark, model):
    multi_licence_text = "All rights reserved.\nText.\nReleased under the MIT License."
    docs_df = make_documents(spark, [(1, multi_licence_text), (2, "The MIT License")])
    results_by_id = {row.doc_id: row for row in find_licences(docs_df, model).collect()}
    assert results_by_id[1].licences == ["mit", "proprietary"]
    assert [
        (finding.paragraph, finding.family) for finding in results_by_id[1].findings
    ] == [(0, "proprietary"), (2, "mit")]
    assert results_by_id[2].licence == "unknown"
    assert [
        (finding.family, finding.confirmed) for finding in results_by_id[2].findings
    ] == [("mit", False)]


def test_unknown_probability_is_calibrated(spark, model):
    predictions = classify_paragraphs(
        make_documents(spark, enumerate(text for _, text in STATEMENTS)), model
    ).collect()
    squared_errors = [
        (row.unknown - (STATEMENTS[row.key.doc_id][0] == "unknown")) ** 2
        for row in predictions
    ]
    assert sum(squared_errors) / len(squared_errors) < 0.05
    assert all(0 <= row.probability + row.unknown <= 1 + 1e-9 for row in predictions)


def test_finds_all_licences_in_unseen_corpus(spark, model, medium_source):
    family_by_phrase = {
        "MIT License": "mit",
        "Apache License": "apache",
        "GNU General": "gpl",
        "CC BY-NC": "cc-by-nc",
    }
    family_by_phrase["rights reserved"] = "proprietary"
    expected = [
        (
            doc["doc_id"],
            sorted(
                family
                for phrase, family in family_by_phrase.items()
                if phrase in doc["text"]
            ),
        )
        for doc in table(medium_source, "documents")
    ]
    result_df = find_licences(read_table(spark, medium_source, "documents"), model)
    assert to_multiset(result_df.select("doc_id", "licences")) == to_multiset(expected)


def test_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert (
        find_licences(
            docs_df, fit_licence_model(docs_df, {"mit": ["Under the MIT License."]}, [])
        ).collect()
        == []
    )
