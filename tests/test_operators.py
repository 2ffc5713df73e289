"""Compare the operators with brute-force results, using skewed keys and many partitions."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from ledgerstar.operators import similarity
from ledgerstar.operators.dedupe import keep_first, keep_latest
from ledgerstar.operators.graphs import connected_components
from ledgerstar.operators.joins import as_of_join, lookup
from ledgerstar.operators.ordering import (
    with_row_number,
    with_group_row_number,
    with_running_sums,
)
from ledgerstar.operators.pairing import pair_cells
from ledgerstar.operators.quantiles import exact_percentiles
from ledgerstar.sources.literals import create_literal_df
from tests.support import (
    compute_expected_components,
    get_executed_plan,
    collect_sorted,
    week_timestamp,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 9000 rows: half with one hot key, some with a null key, and the rest spread over many keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 9 != 0 THEN string(id % 101) END AS key"
    return spark.range(0, 9000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS row_no", "int(id * 7 % 50) AS size"
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_keep_first_preserves_nulls_in_first_row(spark):
    df = create_literal_df(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 4, "z"), (None, 3, "y")],
        "key string, row_no bigint, v string",
    )
    assert collect_sorted(keep_first(df, ["key"])) == [(None, 3, "y"), ("a", 1, None)]


def test_keep_latest_selects_first_row_of_latest_extract(spark):
    versions = [
        (1, None, 1),
        (1, week_timestamp(2), 7),
        (1, week_timestamp(2), 5),
        (1, week_timestamp(2), 5),
        (1, week_timestamp(1), 9),
        (2, None, 4),
        (2, None, 3),
    ]
    df = create_literal_df(
        spark, versions, "key int, extracted_at timestamp_ntz, row_no bigint"
    )
    assert collect_sorted(keep_latest(df, ["key"])) == [
        (1, week_timestamp(2), 5),
        (2, None, 3),
    ]


def test_lookup_triggers_skew_join_optimization_unlike_plain_join(skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("size").alias("largest"))
    skew_join_df = lookup(skewed, lookup_df, ["key"])
    plain_join_df = skewed.join(lookup_df, "key", "left")
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert collect_sorted(skew_join_df) == collect_sorted(plain_join_df)


def test_with_row_number_is_consecutive_across_partitions(skewed):
    numbered_rows = collect_sorted(
        with_row_number(skewed, ["row_no"], "n", start=2), "row_no", "n"
    )
    assert [n for _, n in numbered_rows] == list(range(2, 9002))


def test_row_numbering_handles_empty_input(skewed):
    empty_df = skewed.filter("size < 0")
    assert with_row_number(empty_df, ["row_no"], "n").isEmpty()
    assert with_group_row_number(empty_df, ["key"], ["row_no"], "n").isEmpty()


def test_with_group_row_number_matches_window_without_partition_skew(skewed):
    numbered_df = with_group_row_number(skewed, ["key"], ["row_no"], "n")
    windowed_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("row_no"))
    )
    assert collect_sorted(numbered_df) == collect_sorted(windowed_df)
    assert (
        get_max_partition_size(numbered_df.filter("n > 0"))
        < 2000
        < 4500
        <= get_max_partition_size(windowed_df.filter("n > 0"))
    )


def test_global_running_sums_support_descending_order(skewed):
    rows = with_running_sums(
        skewed, [], [desc("size"), "row_no"], reached=col("size")
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (-row.size, row.row_no))
    assert [row.reached for row in sorted_rows] == list(
        accumulate(row.size for row in sorted_rows)
    )


@pytest.mark.parametrize("few_values", [False, True])
def test_exact_percentiles_use_nearest_rank(skewed, few_values):
    sizes_by_key = {}
    for key, size in collect_sorted(skewed, "key", "size"):
        sizes_by_key.setdefault(key, []).append(size)
    expected = [
        (key, len(v), *(v[-(-len(v) * p // 100) - 1] for p in (1, 50, 90, 100)))
        for key, v in sizes_by_key.items()
    ]
    percentiles = {"a": 1, "b": 50, "c": 90, "d": 100}
    assert (
        collect_sorted(
            exact_percentiles(skewed, ["key"], "size", percentiles, few_values)
        )
        == expected
    )


def test_as_of_join_matches_latest_event_at_or_before_row_time(spark):
    rng = random.Random(5)
    keys = ["hot"] * 5 + ["a", "b", "eventless", None]
    times = [None, *range(30)]
    rows = [
        (row_id, rng.choice(keys), rng.choice(times + [12] * 30))
        for row_id in range(600)
    ]
    key_time_pairs = {
        (rng.choice(["hot", "a", "b", None]), rng.choice(times)) for _ in range(25)
    }
    key_time_pairs |= {("hot", None), ("hot", 12)}
    events = [
        (key, since, None if since == 12 else f"{key}@{since}")
        for key, since in key_time_pairs
    ]

    def get_label_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (-1 if since is None else since, label)
            for k, since, label in events
            if k == key and (since or 0) <= time
        ]
        return max(candidates, default=(0, None))[1]

    joined_df = as_of_join(
        create_literal_df(spark, rows, "id int, key string, time int"),
        create_literal_df(spark, events, "key string, since int, label string"),
        by="key",
        time="time",
        since="since",
        row_id="id",
    )
    assert collect_sorted(joined_df) == [
        (row_id, key, time, get_label_as_of(key, time)) for row_id, key, time in rows
    ]


def test_pair_cells_matches_one_to_one_and_drops_unmatched_rows(spark):
    schema = "column_id int, value string, row_no bigint"
    left_df = create_literal_df(
        spark,
        [(0, "a", 3), (0, "a", 1), (0, "a", 2), (0, "b", 4), (0, None, 5)],
        schema,
    )
    right_df = create_literal_df(
        spark,
        [(0, "a", 20), (0, "a", 10), (1, "a", 30), (0, "c", 40), (0, None, 50)],
        schema,
    )
    pairs = collect_sorted(
        pair_cells(left_df, right_df), "right_id", "left_row_no", "right_row_no"
    )
    assert pairs == [(0, 1, 10), (0, 2, 20), (1, 1, 30)]


def test_connected_components_are_correct_with_few_edges_per_task(spark):
    rng = random.Random(11)
    random_nodes = rng.sample(range(-(10**15), 10**15), 200)
    edges = list(zip(random_nodes, random_nodes[1:]))
    edges += [(node, node + 1) for node in range(1000, 1200)]
    edges += [(leaf, 5000) for leaf in range(5001, 5300)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(100)]

    nodes_by_component = {}
    edges_df = create_literal_df(spark, edges, "src bigint, dst bigint")
    for node, component in (
        connected_components(edges_df, edges_per_task=100)
        .select("node", "component")
        .collect()
    ):
        nodes_by_component.setdefault(component, []).append(node)
    edge_groups = compute_expected_components({edge: edge for edge in edges})
    expected = [
        sorted({node for edge in group for node in edge}) for group in edge_groups
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(expected)


def test_find_similar_pairs_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    # Synthetic company names with spelling variants, plus one name shared by a third of the rows.
    rng = random.Random(2)
    names = [
        "".join(rng.choices("ABCDEÉFGH ", k=rng.randint(3, 40))) for _ in range(40)
    ]
    texts = [
        name[:pos] + rng.choice("XY") + name[pos:]
        for name in names
        for pos in (0, len(name) // 2, len(name))
    ]
    texts += [
        *names,
        *[names[0]] * 70,
        "AB",
        "AB",
        "",
        None,
        "\N{DESERET CAPITAL LETTER BEE}" * 3,
    ]
    df = create_literal_df(
        spark,
        [(f"m{n:03d}", n, text) for n, text in enumerate(texts)],
        "member string, row_no bigint, text string",
    )

    trigrams = {
        f"m{n:03d}": {t[i : i + 3] for i in range(len(t) - 2)}
        for n, t in enumerate(texts)
        if t and len(t) > 2
    }
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(trigrams, 2)
    }
    actual = sorted(
        tuple(row) for row in similarity.find_similar_pairs(df, 0.7).collect()
    )
    assert actual == [(a, b, score) for (a, b), score in scores.items() if score >= 0.7]
