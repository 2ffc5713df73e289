import re
from collections import defaultdict

from ledgerstar.llm.decontamination import drop_contaminated, find_contamination
from ledgerstar.llm.queries import benchmark_overlap
from ledgerstar.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, generate_text
from tests.support import assert_matches_sql, get_executed_plan

SCHEMA = "item_id bigint, text string"
PASSAGE = generate_text(1, 30).split()

# Synthetic benchmark data.
BENCHMARK_ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[10:25])),
    (10, " ".join(PASSAGE[10:25])),
    (3, "Élan"),
    (4, "Two, words"),
    (5, "go go go go go"),
    (None, "an item without id"),
    (6, None),
    (7, " ... "),
]
TEXTS = [
    "-".join(PASSAGE).upper(),
    " ".join(PASSAGE[:12]),
    " ".join([*PASSAGE[:6], "changed", *PASSAGE[7:20]]),
    " ".join(reversed(PASSAGE)),
    f"{' '.join(PASSAGE[:13])} {generate_text(2, 247)}",
    f"{generate_text(2, 248)} {' '.join(PASSAGE[:13])}",
    "élan ÉLAN words two_words two",
    "go go go go, stop " + "go " * 100_000,
    "An item without ID.",
    f"{generate_text(3, 40_000)} {' '.join(PASSAGE)}",
]
ROWS = [
    *enumerate(TEXTS),
    *EDGE_CASE_ROWS,
    (None, TEXTS[0]),
    (0, TEXTS[0]),
    (0, TEXTS[1]),
]


def compute_expected_overlap(rows, items) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return results


def test_overlap_matches_reference_without_python_udfs(spark, like_a_cluster):
    result_df = find_contamination(
        make_documents(spark, ROWS), create_literal_df(spark, BENCHMARK_ITEMS, SCHEMA)
    )
    expected = compute_expected_overlap(ROWS, BENCHMARK_ITEMS)
    assert (
        expected[0] == (0, 30, 30, ["10", "2"], True)
        and expected[4][-1]
        and not expected[5][-1]
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_drops_contaminated_documents_and_preserves_others(spark):
    clean_rows = [
        row
        for row, result in zip(ROWS, compute_expected_overlap(ROWS, BENCHMARK_ITEMS))
        if not result[-1]
    ]
    result_df = drop_contaminated(
        make_documents(spark, ROWS), create_literal_df(spark, BENCHMARK_ITEMS, SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(make_documents(spark, clean_rows))


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), create_literal_df(spark, BENCHMARK_ITEMS, SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents(spark, EDGE_CASE_ROWS), create_literal_df(spark, [], SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_overlap(EDGE_CASE_ROWS, [])
    )


def test_benchmark_overlap_matches_reference_sql(spark, medium_source):
    assert_matches_sql(
        benchmark_overlap(spark, medium_source), "benchmark_overlap", medium_source
    )
