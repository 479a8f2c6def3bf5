"""Tests that each corpus pipeline stage filters out only the expected rows."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from ledgermill.llm.packing import pack_along_curve
from ledgermill.llm.tokens import get_tokenizer_path
from ledgermill.sources import tables
from ledgermill.workers import batches_of
from ledgermill.workspace import stored
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_rows, table
from tests.llm.test_minhash import brute_force_duplicate_groups

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_sample_data_with_edge_cases(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "documents")]
    non_alphabetic_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (None, "12 + 3", "en", None, 6),
    ]
    docs_df = table(
        spark,
        [*rows, *rows[:20], *non_alphabetic_rows],
        DOCUMENTS_SCHEMA,
        "score predicted document kept",
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            [
                (row.doc_id, row.text)
                for row in docs_df.where("score = 'clash'").collect()
            ]
        )
    after_toxicity, after_language, after_dedup = (
        {doc_id for doc_id, _ in output} for output in stage_outputs
    )

    labels = read_table_rows(sample_dir, "labels")
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (0, 1)
    )
    assert len(clean_ids - after_toxicity) <= 0.01 * len(clean_ids) and len(
        toxic_ids & after_toxicity
    ) <= 0.15 * len(toxic_ids)
    assert {-1, -2, None} <= after_toxicity - after_language and len(
        after_toxicity - after_language
    ) <= 6
    assert after_dedup == {
        doc_id
        for doc_id, _, _, is_kept in brute_force_duplicate_groups(stage_outputs[1], 5)
        if is_kept
    }
    assert len(stage_outputs[2]) == len(after_dedup) < len(after_language)
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack(spark, docs_df, sample_dir).collect()
    } == after_dedup


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        tables.path(str(tmp_path), "documents")
    )
    table(spark, [], "doc_id long, toxic int").write.parquet(
        tables.path(str(tmp_path), "labels")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_edge_case_rows_without_label_or_language_reach_packing_stage(spark, tmp_path):
    table(spark, [], "doc_id long, toxic int").write.parquet(
        tables.path(str(tmp_path), "labels")
    )
    rows = [(*row, None, None, None) for row in make_edge_case_rows()]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    for (name, stage), expected in zip(corpus_pipeline.STAGES, [rows, rows, set(rows)]):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert_rows(docs_df, expected)
    segment_doc_ids = [
        segment.doc_id
        for segment in corpus_pipeline.pack(spark, docs_df, str(tmp_path)).collect()
    ]
    assert (
        set(segment_doc_ids) == {row[0] for row in rows}
        and len(segment_doc_ids) > len(rows) + 10
    )


def test_small_batch_packing_preserves_output_and_restores_config(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_max_batch_bytes() -> int:
        texts_df = spark.range(0, 1000, numPartitions=1).selectExpr(
            "repeat('x', 1000) AS text"
        )
        return max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    with batches_of(spark, 50_000):
        assert measure_max_batch_bytes() < 100_000
    docs_df = documents(spark, make_edge_case_rows())
    expected = pack_along_curve(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    ).collect()
    assert_rows(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)).drop("ids_crc32"), expected
    )
    assert measure_max_batch_bytes() > 1_000_000
