"""Test full-corpus and incremental line deduplication against a pure-Python reference."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgermill import storage
from ledgermill.llm.lines import LineIndex, CommonLineRule, drop_common_lines
from ledgermill.sinks.bucketed import BucketedFolder
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.test_plans import count_plan_nodes, explain_plan

FOOTER = "All rights are reserved."


def key_of(line: str) -> str:
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()


def reference_clean_lines(
    rows, rule: CommonLineRule = CommonLineRule(), keeper=max
) -> list[dict]:
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(key_of, (text or "").split("\n")):
            if doc_id is not None and len(key) >= rule.least_chars:
                doc_ids_by_key[key].add(doc_id)
    keeper_by_key = {
        key: keeper(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= rule.least_documents
    }
    cleaned = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if keeper_by_key.get(key_of(line), doc_id) == doc_id
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        cleaned.append(
            {"doc_id": doc_id, "text": text and "\n".join(retained_lines), **counts}
        )
    return cleaned


def make_corpus(num_docs: int) -> list[tuple[int, str]]:
    """Generate a corpus where many lines occur in one to three documents and every third document has the footer."""
    rng = random.Random(3)
    line_pool = [generate_text(seed, 8) for seed in range(2 * num_docs)]

    def sample_line() -> str:
        return (
            rng.choice(["", " ", "\t"])
            + rng.choice([str, str.upper])(rng.choice(line_pool))
            + rng.choice(["", "\r"])
        )

    return [
        (
            i - 5,
            "\n".join(
                [
                    sample_line(),
                    sample_line(),
                    "",
                    sample_line(),
                    *[FOOTER] * (i % 3 == 0),
                ]
            ),
        )
        for i in range(num_docs)
    ]


@pytest.mark.parametrize(
    ("rule", "batches", "fan_in"),
    [(CommonLineRule(), 5, 2), (CommonLineRule(5, 2), 1, 4)],
)
def test_common_lines_are_retained_only_in_highest_doc_id(spark, rule, batches, fan_in):
    edge_case_lines = [
        "x" * 19,
        "y" * 20,
        "é" * 19,
        "É" * 20,
        "é" * 20,
        "\U0001f989" * 19,
        f" {FOOTER}",
        f"{FOOTER}\x1c",
    ]
    rows = (
        make_corpus(150)
        + make_edge_case_rows()
        + list(enumerate(EDGE_CASE_TEXTS * 2, 300))
    )
    rows += [
        (doc_id, "\n".join(edge_case_lines))
        for doc_id in (-(2**63), 2**53 + 1, 2**63 - 1)
    ]
    rows += [
        (200, f"{FOOTER}\n" * 50_000),
        (201, FOOTER),
        (9999, f"{FOOTER}\n{FOOTER}"),
        (None, f"{FOOTER}\nmine"),
    ]
    rows += [(202, generate_text(-7, 9))] * 3 + [
        (202, f"other\n{FOOTER}"),
        (None, generate_text(-7, 9)),
        (203, generate_text(-7, 9)),
    ]
    cleaned_df = drop_common_lines(
        documents(spark, rows, "n_lines hash document dropped"), rule, batches, fan_in
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        "hash",
        "document",
        "dropped",
        "n_dropped",
    ]
    passthrough_columns = dict.fromkeys(["hash", "document", "dropped"], "clash")
    assert_rows(
        cleaned_df,
        [row | passthrough_columns for row in reference_clean_lines(rows, rule)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")], [(None, FOOTER)] * 3])
def test_corpus_without_indexable_lines_is_unchanged(spark, rows):
    assert_rows(drop_common_lines(documents(spark, rows)), reference_clean_lines(rows))


def test_incremental_index_recovers_from_interruption_and_ignores_replays(
    spark, tmp_path, monkeypatch
):
    def open_index() -> LineIndex:
        return LineIndex(spark, f"{tmp_path}/line index", buckets=3, fan_in=2)

    def raise_interrupted(*_):
        raise InterruptedError

    rows, run_counts = make_corpus(80), []
    batches = [
        documents(spark, [row for row in rows if row[0] % 4 == batch_id])
        for batch_id in range(4)
    ]
    for batch_id, batch_df in enumerate(batches):
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(storage, "write_note", raise_interrupted)
                open_index().add(batch_df, batch_id)
        open_index().add(batch_df, batch_id)
        open_index().add(batches[0], 0)
        run_counts.append(open_index().runs_per_level)
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]
    expected = reference_clean_lines(
        rows, keeper=lambda ids: min(ids, key=lambda doc_id: (doc_id % 4, -doc_id))
    )
    assert_rows(open_index().clean(documents(spark, rows)), expected)
    with pytest.raises(ValueError, match="Batch 4 comes next"):
        open_index().add(batches[0], 6)
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, f"{tmp_path}/line index", CommonLineRule(10))


def test_add_shuffles_only_the_batch_and_writes_only_new_entries(
    spark, tmp_path, monkeypatch
):
    write_stats = []
    original_write = BucketedFolder.write

    def spy_write(folder, df, label):
        write_stats.append(
            (
                explain_plan(df).count("SortMergeJoin LeftAnti"),
                count_plan_nodes(df, "Exchange"),
                df.count(),
            )
        )
        return original_write(folder, df, label)

    monkeypatch.setattr(BucketedFolder, "write", spy_write)
    index = LineIndex(spark, str(tmp_path), buckets=8, fan_in=3)
    for first_id in (0, 2, 4):
        index.add(documents(spark, [(first_id, FOOTER), (first_id + 1, FOOTER)]))
    assert write_stats == [(0, 1, 2), (1, 1, 1), (2, 1, 0), (0, 0, 3)]
    assert len(list(tmp_path.glob("run-*"))) == 1
    assert [row.keeper for row in index.common_lines().collect()] == [1]
