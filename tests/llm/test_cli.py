"""Tests that corpus CLI jobs write their output and report failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from shelfmart.llm.cli import JOBS, main
from tests.llm.corpus import tokenizer_path


def run(job: str, **options: object) -> int:
    return main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_every_job_writes_output(spark, small_tables, tmp_path):
    docs_path, labels_path, pages_path, embeddings_path = (
        f"{small_tables}/{name}.parquet"
        for name in ("documents", "labels", "pages", "embeddings")
    )
    job_options = {
        "write-archives": {"input": pages_path},
        "read-archives": {"input": tmp_path / "write-archives"},
        "score-toxicity": {"labels": labels_path},
        "mix": {"weights": '{"src1": 3, "src2": 1}', "epochs": 2},
        "pack": {"tokenizer": tokenizer_path(), "end_id": 50256},
        "shard": {"shards": 3},
        "search": {
            "input": embeddings_path,
            "queries": embeddings_path,
            "metric": "squared_distance",
        },
    }

    def run_job(job: str) -> int:
        return run(
            job,
            **{
                "input": docs_path,
                "output": tmp_path / job,
                **job_options.get(job, {}),
            },
        )

    first_job, *other_jobs = JOBS
    assert run_job(first_job) == 0
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert dict(zip(other_jobs, pool.map(run_job, other_jobs))) == dict.fromkeys(
            other_jobs, 0
        )
    assert not any(
        spark.read.parquet(str(tmp_path / job)).isEmpty() for job in other_jobs
    )


def test_fails_without_overwriting_non_empty_output_dir(spark, small_tables, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    assert (
        run("fingerprint", input=f"{small_tables}/documents.parquet", output=tmp_path)
        == 1
    )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
