"""Cluster near-duplicate documents by word shingle similarity, and keep one document per cluster.

1. Compute a MinHash signature for every text, and collapse exact duplicates into one node.
2. Compare the signatures of nodes that share an LSH bucket, and connect likely matches into
   candidate components.
3. Reread only the texts in candidate components, and verify matches on the full shingle sets.
4. Take the connected components of the verified edges as the final clusters.

Boilerplate shared by many documents creates *hot buckets* of dissimilar texts. A hot bucket is
replaced by prefix filter buckets keyed on its members' rarest shingles, which miss no similar pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from ledgerstar.llm.batches import Columns, map_texts
from ledgerstar.llm.frames import (
    KEY_TYPE,
    doc_key,
    key_documents,
    text_or_empty,
    join_on_key,
    anti_join_keys,
)
from ledgerstar.llm.linking import find_spanning_edges
from ledgerstar.llm.minhash import (
    JaccardMatcher,
    SignatureMatcher,
    MinHash,
    ShingleSets,
)
from ledgerstar.operators.graphs import connected_components
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import materialized

# Documents per block. Blocks hold fewer when the average text is larger than TEXT_BYTES.
BLOCK_DOCUMENTS = 1024
TEXT_BYTES = 2048

# A bucket that spans more blocks than this is treated as hot.
HOT_BUCKET_BLOCKS = 8


def _min_doc_key(key_col: str) -> Column:
    """Aggregate to the key with the smallest ``doc_id``, ordering nulls last."""
    return F.min(struct(col(key_col)["doc_id"].isNull(), col(key_col).alias("key")))[
        "key"
    ]


def _compute_signatures(docs: DataFrame, scheme: MinHash) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "digest": batch["digest"],
            **scheme.sign(batch["text"]),
        }

    texts = docs.select(doc_key(), text_or_empty().alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    schema = f"key {KEY_TYPE}, digest binary, n_shingles bigint, bands array<bigint>, signature binary"
    return map_texts(texts, compute_batch_signatures, schema)


def _build_nodes(signatures: DataFrame) -> DataFrame:
    aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    distinct_texts = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(_min_doc_key("key").alias("key"), *aggs)
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _filter_shared_buckets(bucketed: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one row, and add the bucket size as ``count``."""
    return bucketed.join(
        materialized(bucketed.groupBy("bucket").count().filter("count > 1")), "bucket"
    )


def _find_candidates(nodes: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return nodes that share a bucket. Summed bucket sizes approximate a node's centrality in its cluster."""
    candidates = (
        _filter_shared_buckets(nodes.select("node", explode("bands").alias("bucket")))
        .groupBy("node")
        .agg(
            collect_list(when(col("count") <= max_bucket_size, col("bucket"))).alias(
                "buckets"
            ),
            (F.max("count") > max_bucket_size).alias("crowded"),
            F.sum("count").alias("centrality"),
        )
    )
    return candidates.join(
        nodes.select("node", "key", "n_shingles", "signature"), "node"
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = join_on_key(
        docs.select(doc_key(), text_or_empty().alias("text")),
        nodes.select("key"),
        "left_semi",
    )
    return texts.dropDuplicates(["key"]).join(nodes, "key")


def build_prefix_filter_buckets(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the prefix filter ``buckets`` for each ``node`` (Xiao, Wang, Lin and Yu, 2008).

    With shingles sorted by ascending frequency, two sets with an overlap of k share a shingle before their
    last k - 1. The smaller set needs proportionally more overlap, so only its shorter index prefix creates buckets.
    """

    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(batch["text"], scheme.shingle_words)
        shingles = pa.ListArray.from_arrays(
            np.append(0, sets.sizes.cumsum()), sets.hashes().view(np.int64)
        )
        return {"node": batch["node"], "size": sets.sizes, "shingles": shingles}

    schema = "node bigint, size bigint, shingles array<bigint>"
    sets = materialized(map_texts(texts.select("node", "text"), hash_shingles, schema))
    # Shingles unique to one text sort first and need no bucket.
    shared = _filter_shared_buckets(
        sets.select("node", "size", explode("shingles").alias("bucket"))
    )
    by_frequency_desc = sort_array(collect_list(struct("count", "bucket")), asc=False)[
        "bucket"
    ]
    ranked = shared.groupBy("node", "size").agg(by_frequency_desc.alias("ranked"))
    min_percent = scheme.min_percent
    prefixes = materialized(
        ranked.select("node", "size", posexplode("ranked").alias("commoner", "bucket"))
        .filter(f"100 * (commoner + 1L) >= {min_percent} * size")
        .selectExpr(
            "node",
            "bucket",
            f"{100 + min_percent} * (commoner + 1L) >= {2 * min_percent} * size AS opens",
        )
    )
    indexed_prefixes = lookup(
        prefixes,
        prefixes.filter("opens").select("bucket").distinct(),
        ["bucket"],
        "left_semi",
    )
    return indexed_prefixes.groupBy("node").agg(collect_list("bucket").alias("buckets"))


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, scheme: MinHash, block_documents: int
) -> DataFrame:
    node_cols = ["node", "centrality", "n_shingles", "signature"]
    candidates = materialized(
        _find_candidates(nodes, HOT_BUCKET_BLOCKS * block_documents)
    )
    bucketed = candidates.select("buckets", *node_cols)
    hot_nodes = candidates.filter("crowded").drop("buckets")
    if not hot_nodes.isEmpty():
        rebucketed = build_prefix_filter_buckets(
            _with_texts(hot_nodes, docs), scheme
        ).join(hot_nodes, "node")
        bucketed = bucketed.union(materialized(rebucketed.select(bucketed.columns)))
    bucket_members = bucketed.select(
        explode("buckets").alias("group"), lit(1).alias("weight"), *node_cols
    )
    components = connected_components(
        find_spanning_edges(
            bucket_members, partial(SignatureMatcher, scheme), block_documents
        )
    )

    component_members = candidates.join(components, "node")
    component_members = materialized(
        component_members.selectExpr("key", "component AS group", *node_cols)
    )
    weight = greatest(octet_length("text"), lit(TEXT_BYTES)).alias("weight")
    with_texts = materialized(
        _with_texts(component_members, docs).select("group", weight, "text", *node_cols)
    )
    return find_spanning_edges(
        with_texts, partial(JaccardMatcher, scheme), block_documents * TEXT_BYTES
    )


def _assign_representatives(
    docs: DataFrame, scheme: MinHash, block_documents: int
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and the key of its cluster representative (``leader``)."""
    signatures = materialized(_compute_signatures(docs, scheme))
    nodes = materialized(_build_nodes(signatures))
    components = connected_components(
        _find_duplicate_edges(docs, nodes, scheme, block_documents)
    )
    node_keys = nodes.select("node", "digest", "key")
    representatives = (
        node_keys.join(components, "node")
        .groupBy("component")
        .agg(_min_doc_key("key").alias("leader"))
    )
    assignments = node_keys.join(
        lookup(components, representatives, ["component"]), "node", "left"
    )
    assignments = assignments.select(
        "digest", coalesce("leader", "key").alias("leader")
    )
    assigned_docs = lookup(
        signatures.select("key", "digest", "n_shingles"), assignments, ["digest"]
    )
    return assigned_docs.select(
        "key", "n_shingles", coalesce("leader", "key").alias("leader")
    )


def find_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it
    equals ``doc_id``. Edges have no false positives; see ``MinHash`` for the false negative rate. Buckets and
    clusters can be any size, and ``block_documents`` only affects how the work is partitioned.

    A null text or one without words has no shingles and matches nothing, not even exact duplicates. Null
    ids sort last, so ``component_id`` is null only if every id in the cluster is null. Rows that share
    an id are matched on text alone, and duplicate rows get the same result.
    """
    return _assign_representatives(docs, scheme, block_documents).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` cluster, with all its columns.

    Ties, including duplicate rows, are broken deterministically. Texts without words are always kept.
    """
    assignments = (
        _assign_representatives(docs, scheme, block_documents)
        .filter("n_shingles > 0")
        .groupBy("key", "leader")
        .count()
    )
    duplicates = materialized(assignments.filter("key != leader OR count > 1"))
    tied_keys = duplicates.filter("key = leader").select("key")
    if tied_keys.isEmpty():
        return anti_join_keys(docs, duplicates)
    deduped = (
        join_on_key(key_documents(docs), tied_keys)
        .groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return anti_join_keys(docs, duplicates).union(deduped.select("row.*"))
