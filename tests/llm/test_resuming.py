"""Tests for resuming and rerunning the corpus pipeline."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from cohortcast.filesystem import list_names
from cohortcast.runtime import get_scratch_root, create_local_df
from tests.llm.samples import random_text
from tests.support import rows_of


@pytest.fixture
def calls(monkeypatch) -> list[str]:
    """Replace the pipeline stages with two stubs that increment each id, and record which stages are called."""
    called_stages = []

    def make_stage(name: str):
        def increment_ids(spark, docs_df, sf_dir):
            called_stages.append(name)
            return docs_df.selectExpr("id + 1 AS id")

        return name, increment_ids

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    return called_stages


def test_resume_after_write_failure_reruns_only_failed_stage(
    spark, tmp_path, monkeypatch, calls
):
    def fail_on_write(spark, docs_df, sf_dir):
        return docs_df.selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")

    spark.range(8, numPartitions=4).write.parquet(f"{tmp_path}/documents.parquet")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [corpus_pipeline.STAGES[0], ("second", fail_on_write)],
        )
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    for _ in range(2):
        assert rows_of(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        ) == list(zip(range(2, 10)))
    assert calls == ["first", "second"]


@pytest.mark.parametrize(
    ("mode", "expected"), [("append", [(2,), (7,)]), ("overwrite", [(7,)])]
)
def test_changed_input_reruns_all_stages(spark, tmp_path, calls, mode, expected):
    spark.range(1).write.parquet(f"{tmp_path}/documents.parquet")
    first_run_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    spark.range(5, 6).write.mode(mode).parquet(f"{tmp_path}/documents.parquet")

    assert (
        rows_of(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
        == expected
    )
    assert calls == ["first", "second"] * 2
    assert rows_of(first_run_df) == [(2,)]


@pytest.mark.parametrize("n_documents", [0, 6])
def test_full_pipeline_reuses_stage_outputs_and_cleans_up_scratch_tables(
    spark, tmp_path, n_documents
):
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, 50), "web") for doc_id in range(n_documents)]
    create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")

    def run_pipeline() -> tuple[list, set[Path]]:
        tokenized_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        return rows_of(tokenized_df.select("doc_id")), set(
            tmp_path.glob("out/*/*/*.parquet")
        )

    scratch_tables_before = list_names(spark, get_scratch_root(spark))
    doc_ids, output_files = run_pipeline()
    assert set(list_names(spark, get_scratch_root(spark))) <= set(scratch_tables_before)
    assert doc_ids == list(zip(range(n_documents)))
    assert {path.parts[-3] for path in output_files} == {
        name for name, _ in corpus_pipeline.STAGES
    }
    assert run_pipeline() == (doc_ids, output_files)
