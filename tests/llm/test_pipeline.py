"""Stage-level and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from shelfrank.llm import queries
from shelfrank.llm.corpus import read
from shelfrank.llm.token_store import audit_tokens
from tests.llm import brute_force
from tests.llm.corpora import row_multiset


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, documents, tmp_path, monkeypatch
):
    for name in ("labels", "benchmark"):
        read(spark, medium_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "work_folder", lambda _: str(tmp_path))
    tokens = corpus_pipeline.run(spark, str(tmp_path))

    stages = [
        read(spark, str(tmp_path), name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == documents.dtypes for stage in stages)
    filtered, deduplicated, decontaminated, mixed = (
        row_multiset(stage, "doc_id", "text") for stage in stages
    )
    assert (
        row_multiset(documents, "doc_id", "text")
        >= filtered
        >= deduplicated
        >= decontaminated
        and mixed <= decontaminated + decontaminated
    )
    clusters = brute_force.near_duplicates(list(filtered))
    assert {doc_id for doc_id, _ in deduplicated} == {
        doc_id for doc_id, *_, is_canonical in clusters if is_canonical
    }
    contamination = brute_force.compute_contamination(
        list(deduplicated), read(spark, medium_dir, "benchmark").collect()
    )
    assert {doc_id for doc_id, _ in decontaminated} == {
        doc_id for doc_id, *_, is_contaminated in contamination if not is_contaminated
    }
    assert row_multiset(tokens, "doc_id") == row_multiset(stages[-1], "doc_id")
    assert bool(mixed) == (not documents.isEmpty())


def test_interrupted_run_resumes_after_completed_stages(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    def inject_failure(step):
        return lambda *args: step(*args).filter(raise_error("stopped").cast("boolean"))

    target = f"{tmp_path}/prepared"
    failure_points = [
        (
            corpus_pipeline,
            "drop_contaminated",
            ["drop_low_quality", "drop_near_duplicates"],
        ),
        (queries, "audit_tokens", ["drop_contaminated", "take_mix", "store_and_audit"]),
    ]
    for module, name, completed_steps in failure_points:
        with monkeypatch.context() as patch, pytest.raises(
            PySparkException, match="stopped"
        ):
            patch.setattr(module, name, inject_failure(getattr(module, name)))
            corpus_pipeline.run_pipeline_to_dir(spark, small_dir, target)
        for step in completed_steps:
            monkeypatch.setattr(
                corpus_pipeline,
                step,
                lambda *_: pytest.fail("a finished step ran again"),
            )
    corpus_pipeline.main([small_dir, target])
    monkeypatch.undo()

    expected = row_multiset(corpus_pipeline.run(spark, small_dir))
    assert (
        row_multiset(read(spark, target, "token_ids"))
        == row_multiset(audit_tokens(spark, f"{target}/tokens"))
        == expected
    )
    assert f"token_ids: {expected.total():,} rows" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_pipeline_to_dir(spark, f"{tmp_path}/other", target)
