import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm.linking import find_spanning_edges
from ledgerstar.llm.minhash import MinHash
from ledgerstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    build_prefix_filter_buckets,
)
from ledgerstar.llm.queries import near_duplicate_groups
from ledgerstar.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, generate_text
from tests.support import assert_matches_sql, compute_expected_components, settings


def shingles(text: str | None) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return (
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_groups(rows) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    edges_by_node = {node: set() for node in range(len(rows))}
    for left, right in combinations(edges_by_node, 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            edges_by_node[left].add((left, right))
            edges_by_node[right].add((left, right))
    results = []
    for component in compute_expected_components(edges_by_node):
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        results += [
            (
                rows[node][0],
                len(shingle_sets[node]),
                min_doc_id,
                rows[node][0] == min_doc_id,
            )
            for node in component
        ]
    return results


def make_number_text(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def test_minhash_is_unbiased_and_finds_pairs_at_threshold():
    minhash, n_pairs = MinHash(), 1000
    texts = [
        make_number_text(100 * pair + shift, 100 * pair + shift + 32)
        for shift in (0, 4)
        for pair in range(n_pairs)
    ]
    sketches = minhash.sign(pa.array(texts))
    signatures = minhash.unpack(pa.array(sketches["signature"]))
    estimates = minhash.estimate(signatures[:n_pairs], signatures[n_pairs:])
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.036
    )
    assert estimates.min() >= minhash.least_estimate()
    assert minhash.estimate(
        signatures[1:n_pairs], signatures[: n_pairs - 1]
    ).mean() == pytest.approx(0, abs=0.005)
    bands = sketches["bands"].values.to_numpy().reshape(2, n_pairs, -1)
    assert (bands[0] == bands[1]).any(axis=1).all()
    assert (bands[0] == bands[1]).mean() == pytest.approx(0.75**5, abs=0.01)
    assert minhash.sign(pa.array([""]))["n_shingles"].tolist() == [0]


def test_large_groups_preserve_connectivity_with_bounded_tile_size(spark):
    rng = random.Random(7)
    values = [rng.choice([0, rng.randint(0, 900)]) for _ in range(600)]
    groups = [0 if node < 500 else node // 5 for node in range(600)]

    def make_similarity_predicate(batch: pa.RecordBatch, tiles: np.ndarray):
        assert np.bincount(tiles).max() <= 150
        batch_values = batch["value"].to_numpy()
        return lambda left, right: abs(batch_values[left] - batch_values[right]) <= 2

    rows = [(groups[node], node, 1, -values[node], values[node]) for node in range(600)]
    members_df = create_literal_df(
        spark,
        rows,
        "group bigint, node bigint, weight bigint, centrality bigint, value bigint",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        spanning_edges = [
            tuple(edge)
            for edge in find_spanning_edges(
                members_df, make_similarity_predicate, 40
            ).collect()
        ]
    candidate_pairs = (
        (a, b) for a, b in combinations(range(600), 2) if groups[a] == groups[b]
    )
    all_edges = [(a, b) for a, b in candidate_pairs if abs(values[a] - values[b]) <= 2]

    def find_components(edges) -> set[frozenset]:
        keys_by_node = {node: set() for node in range(600)}
        for left, right in edges:
            keys_by_node[left].add(min(left, right))
            keys_by_node[right].add(min(left, right))
        return set(map(frozenset, compute_expected_components(keys_by_node)))

    assert find_components(spanning_edges) == find_components(all_edges)
    assert len(spanning_edges) < 600 < len(all_edges) / 50


@pytest.mark.parametrize("block_documents", [8, 1], ids=["blocks", "crowded"])
def test_groups_match_all_pairs_comparison(spark, like_a_cluster, block_documents):
    rng = random.Random(8)
    original_words = generate_text(1, 120).split()

    def make_near_duplicate() -> str:
        changed_positions = set(rng.sample(range(120), rng.randint(1, 5)))
        return " ".join(
            str(rng.random()) if i in changed_positions else word
            for i, word in enumerate(original_words)
        )

    texts = [
        *(make_near_duplicate() for _ in range(60)),
        *(
            f"{generate_text(2, 60)} {generate_text(seed, seed % 25)}"
            for seed in range(100, 140)
        ),
        *(make_number_text(1000 + 4 * step, 1032 + 4 * step) for step in range(12)),
        *[generate_text(3, 40)] * 30,
        *(
            make_number_text(0, 32),
            make_number_text(5, 37),
            "Short\ttext",
            "short TEXT ",
            "É",
            "é",
            "",
        ),
        *(generate_text(4, 30_000), generate_text(4, 29_000)),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, generate_text(3, 40)),
        (0, "short text"),
    ]
    result_df = find_near_duplicates(
        make_documents(spark, rows), block_documents=block_documents
    )
    assert to_multiset(result_df) == to_multiset(compute_expected_groups(rows))


def test_prefix_filter_keeps_similar_pairs_and_prunes_boilerplate_matches(spark):
    rng = random.Random(9)
    overlapping_texts = [
        make_number_text(start := rng.randrange(40), start + rng.randint(5, 60))
        for _ in range(150)
    ]
    texts = [
        *overlapping_texts,
        *(
            f"{generate_text(2, 100)} {generate_text(seed, 20)}"
            for seed in range(100, 200)
        ),
    ]
    nodes_df = create_literal_df(spark, enumerate(texts), "node bigint, text string")
    buckets = {
        node: set(node_buckets)
        for node, node_buckets in build_prefix_filter_buckets(
            nodes_df, MinHash()
        ).collect()
    }
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )
    assert max(buckets) < len(overlapping_texts)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (1, text, "a"),
        (None, other_text, "a"),
        (5, "", "a"),
        (5, "", "a"),
        (6, None, "a"),
    ]
    duplicate_rows = [
        (1, text, "b"),
        (1, text, "a"),
        (2, f"{text} more", "a"),
        (None, text, "a"),
        (None, other_text, "b"),
    ]
    docs_df = make_documents(spark, duplicate_rows + expected, ", source string")
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        make_documents(spark, expected, ", source string")
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, medium_source):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_source),
        "near_duplicate_groups",
        medium_source,
    )
