import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerstar.llm import tokens
from ledgerstar.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from ledgerstar.llm.queries import TOKENIZER_FILE, packed_pieces
from ledgerstar.llm.tokens import Encoder, tokenize_pieces, tokenizer_path
from ledgerstar.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    generate_text,
    table,
)

EDGE_CASE_TEXT = "It's  e\u0301 \u0301x J\u030c ΟΔΟΣ a<|endoftext|>b <|ENDOFTEXT|> 12,5%\u00a0\x1c\u0085 \u2003 ſ\r\n"


def compute_expected_chunks(rows, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), chunk_size):
            chunk = token_ids[start : start + chunk_size]
            chunks.append(
                (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            )
    return chunks


def collect_sequences(packed_rows, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def compute_min_sequences(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        compute_min_sequences(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(1)
    characters = [*map(chr, range(0x560)), *" aA.,'s" * 150]
    random_texts = ["".join(rng.choices(characters, k=30_000))]
    for texts in (
        [""],
        random_texts,
        [EDGE_CASE_TEXT, "", "z" * 5000],
        [generate_text(1, 900), " "],
        ["\u2003"],
        [EDGE_CASE_TEXT, generate_text(1, 900)],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [len(expected_ids) for expected_ids in expected],
        )


def test_lower_bound_is_valid_and_tighter_than_naive_bound():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 7))])
        n_sequences = len(set(best_fit_decreasing(lengths, capacity)[0]))
        optimum = compute_min_sequences(lengths.tolist(), capacity)
        assert (
            math.ceil(lengths.sum() / capacity)
            <= lower_bound(lengths, capacity)
            <= optimum
            <= n_sequences
        )
    assert lower_bound(np.full(10, 35), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 4), 100) == 6


def test_best_fit_selects_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([3, 3, 2, 3], [9, 5, 0, 0])


def test_sequences_preserve_all_token_ids(spark):
    rows = [
        (1, EDGE_CASE_TEXT),
        (2, generate_text(2, 20_000)),
        (3, "a " * 63),
        (4, "a " * 64),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(
        tokenize_pieces(
            make_documents(spark, rows), tokenizer_path(TOKENIZER_FILE), 64
        ),
        64,
    ).pieces
    packed_rows = packed_df.collect()
    assert to_multiset(
        (*row[:4], bytes(row.ids)) for row in packed_rows
    ) == to_multiset(compute_expected_chunks(rows, 64))
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in chunks),
            [row.length for row in chunks],
        )
        for sequence_id, chunks in collect_sequences(packed_rows, 64).items()
    ]
    sequences = assemble_sequences(packed_df).collect()
    assert to_multiset(
        (sequence_id, bytes(token_ids), lengths)
        for sequence_id, token_ids, lengths in sequences
    ) == to_multiset(expected)


def test_exchanges_reduce_sequence_count_and_assign_each_chunk_once(spark):
    rng = random.Random(3)
    rows = [(item_id, rng.randint(20, 80)) for item_id in range(600)]
    chunks_df = create_literal_df(spark, rows, "item int, length int").withColumn(
        "offset", lit("other")
    )
    packing = pack_pieces(chunks_df, 100, pieces_per_partition=60, max_exchanges=2)
    packed_rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(rows)
    assert all(row.lower_bound <= row.sequences for row in certificates)
    assert len(collect_sequences(packed_rows, 100)) < sum(
        row.sequences for row in certificates if row.exchange == 0
    )


def test_chunks_with_invalid_length_are_unassigned(spark):
    packed_df = pack_pieces(
        create_literal_df(spark, [(None,), (0,), (10,), (11,)], "length int"), 10
    ).pieces
    assert to_multiset(packed_df.select("length", "offset")) == to_multiset(
        [(None, None), (0, None), (10, 0), (11, None)]
    )


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_pieces(make_documents(spark, []), tokenizer_path(TOKENIZER_FILE))
        ).pieces.collect()
        == []
    )


def test_packing_job_achieves_lower_bound(spark, small_source):
    packed_rows = packed_pieces(spark, small_source).collect()
    expected = compute_expected_chunks(
        ((doc["doc_id"], doc["text"]) for doc in table(small_source, "documents")), 4096
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert len(collect_sequences(packed_rows, 4096)) == lower_bound(
        np.array([row.length for row in packed_rows]), 4096
    )
