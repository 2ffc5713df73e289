import pytest
from pyspark.sql.functions import expr, xxhash64

from ledgerstar.llm import frames
from ledgerstar.llm.frames import (
    doc_key,
    key_documents,
    with_bloom_match,
    join_on_key,
    anti_join_keys,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents


@pytest.mark.parametrize(
    ("members_per_slot", "most_strangers"), [(0, 0), (1, 0.0005), (10, 0.07), (200, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, members_per_slot, most_strangers
):
    n_slots, n_non_members = 1024, 200_000
    n_members = members_per_slot * n_slots
    hashes_df = spark.range(n_members + n_non_members).select(
        xxhash64("id").alias("hash"), expr(f"id < {n_members} AS own")
    )
    flagged_df = with_bloom_match(hashes_df, hashes_df.filter("own"), n_slots)
    total, true_positives, false_positives = flagged_df.selectExpr(
        "count(*)", "count_if(maybe AND own)", "count_if(maybe AND NOT own)"
    ).first()
    assert (total, true_positives) == (n_members + n_non_members, n_members)
    assert false_positives <= most_strangers * n_non_members
    assert flagged_df.filter("maybe IS NULL").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
@pytest.mark.parametrize("chosen", [EDGE_CASE_ROWS[::2], []])
def test_join_and_anti_join_split_rows_with_or_without_broadcast(
    spark, monkeypatch, broadcast_bytes, chosen
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    keys_df = make_documents(spark, chosen).select(doc_key())
    matched_rows, unmatched_rows = (
        [row for row in EDGE_CASE_ROWS if (row in chosen) == is_match]
        for is_match in (True, False)
    )
    assert to_multiset(
        join_on_key(key_documents(docs_df), keys_df).select("row.*")
    ) == to_multiset(make_documents(spark, matched_rows))
    assert to_multiset(anti_join_keys(docs_df, keys_df)) == to_multiset(
        make_documents(spark, unmatched_rows)
    )
