import corpus_pipeline
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import materialized
from tests.llm.corpus import to_multiset, make_documents, generate_text

EXTRA_COLUMNS_SCHEMA = ", lang string, source string, n_chars bigint"
LEAKED_TEXT = generate_text(1000, 30)


def write_benchmark(spark, directory) -> str:
    create_literal_df(
        spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean_rows = [
        *((doc_id, generate_text(doc_id, 80)) for doc_id in range(12)),
        (12, generate_text(12, 5000)),
        (None, generate_text(13, 80)),
    ]
    # Dummy password, not a real credential.
    secret_row = (20, f"{generate_text(20, 80)} password=MadeUpMadeUp1")
    contaminated_rows = [(21, f"{generate_text(21, 80)} {LEAKED_TEXT}")]
    duplicate_rows = [
        clean_rows[0],
        (22, clean_rows[1][1]),
        (23, f"{clean_rows[2][1]} thaner"),
    ]
    unknown_language_rows = [
        (24, None),
        (25, ""),
        (26, "12345"),
        (28, "Привет, как дела"),
    ]
    redacted_row = (20, f"{generate_text(20, 80)} [REDACTED]")
    expected_by_stage = [
        [*clean_rows, secret_row, *contaminated_rows, *duplicate_rows],
        [*clean_rows, secret_row, *contaminated_rows],
        [*clean_rows, secret_row],
        [*clean_rows, redacted_row],
    ]
    rows = [
        (i, text, None if i == 28 else "en", None, len(text or ""))
        for i, text in expected_by_stage[0] + unknown_language_rows
    ]
    docs_df = input_df = make_documents(spark, rows, EXTRA_COLUMNS_SCHEMA)
    source_dir = write_benchmark(spark, tmp_path)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        docs_df = materialized(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == input_df.dtypes, name
        assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
            (i, text, len(text)) for i, text in expected
        ), name
    packed_rows = packing_stage(spark, docs_df, source_dir).collect()
    assert to_multiset(
        (row.doc_id,) for row in packed_rows if row.piece == 0
    ) == to_multiset((doc_id,) for doc_id, _ in expected_by_stage[-1])
    assert max(row.piece for row in packed_rows) > 0


def test_empty_input_returns_expected_columns_and_no_rows(spark, tmp_path):
    make_documents(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
