"""Tests that each corpus pipeline stage processes the previous stage's full output and that failed runs resume."""

from collections import Counter
from dataclasses import replace

import pytest

import corpus_pipeline
from backlot.llm import settings
from backlot.session import with_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_multiset, get_physical_plan, collect_records, stored

SHORT_ROWS = [
    (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
DUPLICATE_ROW = (10, generate_text(1, 90), "en", "src0", 0)
COPY = (11, *DUPLICATE_ROW[1:])
LONG = (12, generate_text(2, 60_000), "de", None, 0)
NAMELESS = (None, generate_text(3, 90), None, "new", 0)
EDGE_CASE_ROWS = [*SHORT_ROWS, DUPLICATE_ROW, DUPLICATE_ROW, COPY, LONG, NAMELESS]


def run_on_edge_case_rows(spark, stage):
    return stage(spark, documents(spark, EDGE_CASE_ROWS), "")


def test_quality_stage_handles_edge_case_rows(spark):
    assert collect_multiset(
        run_on_edge_case_rows(spark, corpus_pipeline.filter_quality)
    ) == Counter(EDGE_CASE_ROWS) - Counter(SHORT_ROWS)


def test_near_duplicate_stage_handles_edge_case_rows(spark):
    blank_rows = SHORT_ROWS[:3]
    non_blank_rows = SHORT_ROWS[3:]
    expected = [blank_rows[0], *non_blank_rows, DUPLICATE_ROW, LONG, NAMELESS]
    assert collect_multiset(
        run_on_edge_case_rows(spark, corpus_pipeline.remove_near_duplicates)
    ) == Counter(expected)


def test_redaction_stage_handles_edge_case_rows(spark):
    expected = [
        (*row[:-1], None if row[1] is None else len(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert collect_multiset(
        run_on_edge_case_rows(spark, corpus_pipeline.redact)
    ) == Counter(expected)


def test_mixing_stage_handles_edge_case_rows(spark):
    # The small leaves cannot fill their budgets, so the long document gets a budget of over half its size.
    assert collect_multiset(
        run_on_edge_case_rows(spark, corpus_pipeline.mix)
    ) == Counter(EDGE_CASE_ROWS)


def test_packing_stage_handles_edge_case_rows(spark):
    pieces = collect_records(run_on_edge_case_rows(spark, corpus_pipeline.pack))
    assert Counter(
        piece["doc_id"] for piece in pieces if piece["piece"] == 0
    ) == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert {piece["length"] for piece in pieces if piece["doc_id"] in (0, 1, 2)} == {1}


def test_near_duplicate_removal_shuffles_text_once_with_auto_broadcast_disabled(
    spark, sample
):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        session, session.read.parquet(f"{sample}/documents.parquet"), sample
    )
    plan_above_scan, _, scan = get_physical_plan(deduplicated_df).partition("FileScan")
    assert "text#" in scan.splitlines()[0] and plan_above_scan.count("Exchange") == 1


def test_processes_injected_rows_and_resumes_after_failure(
    spark, sample, tmp_path, monkeypatch
):
    rows = [tuple(row.values()) for row in stored(sample, "documents")]
    good_ids = {
        label["doc_id"] for label in stored(sample, "labels") if label["quality"]
    }
    original = max(
        (row for row in rows if row[0] in good_ids),
        key=lambda row: len(set(row[1].split())),
    )
    reversed_text = " ".join(original[1].split()[::-1])
    # The email address and token are synthetic test data.
    rows += [(9001, *original[1:]), (9002, original[1] + " more", *original[2:])]
    rows += [(9003, f"{reversed_text} token = {'0a1b2c3d4e' * 4} ada@example.org")]
    rows += [original, *enumerate(EDGE_CASE_TEXTS, 9100), (None,)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def fail(*_):
        raise RuntimeError("lost")

    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/run"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], fail)])
    with pytest.raises(RuntimeError, match="lost"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, fail) for name, _ in stages[:3]], *stages[3:]],
    )
    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path), output_dir))

    stage_outputs = [stored(f"{output_dir}/{name}", name) for name, _ in stages[:-1]]
    assert all(
        list(table[0]) == corpus_pipeline.DOCUMENT_COLUMNS for table in stage_outputs
    )
    filtered, deduplicated, redacted, mixed = (
        {row["doc_id"]: row for row in table} for table in stage_outputs
    )
    assert {9001, 9002, 9003} <= filtered.keys() and not filtered.keys() & {
        None,
        *range(9100, 9200),
    }
    assert deduplicated.keys() <= filtered.keys() - {9001, 9002} and len(
        deduplicated
    ) == len(stage_outputs[1])
    assert redacted.keys() == deduplicated.keys() and redacted[9003]["text"].endswith(
        " token = [SECRET] [EMAIL]"
    )
    assert all(
        "@" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in redacted.values()
    )
    assert all(row == redacted[doc_id] for doc_id, row in mixed.items())
    assert len(stage_outputs[3]) == len(mixed) < len(redacted)
    assert sorted(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == sorted(
        mixed
    )


def test_rejects_reusing_output_dir_with_different_input_or_settings(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("copy", lambda _spark, docs_df, _folder: docs_df.select("text"))],
    )
    input_dir = str(tmp_path)
    output_dir = f"{tmp_path}/run"
    documents(spark, [(1, "first")]).withColumnRenamed(
        "row", "_metadata"
    ).write.parquet(f"{input_dir}/documents.parquet")
    for equivalent_path in (input_dir, f"{input_dir}/"):
        assert collect_multiset(
            corpus_pipeline.run(spark, equivalent_path, output_dir)
        ) == {("first",): 1}
    with pytest.raises(ValueError, match="input was 1 rows"):
        corpus_pipeline.run(spark, sample, output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="another run: mixing was"
    ):
        patch.setattr(settings, "MIXTURE", replace(settings.MIXTURE, seed=1))
        corpus_pipeline.run(spark, input_dir, output_dir)
    documents(spark, [(1, "other")]).write.mode("overwrite").parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="input was 1 rows"):
        corpus_pipeline.run(spark, input_dir, output_dir)


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
