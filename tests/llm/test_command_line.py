"""Tests for running corpus jobs from the command line."""

import pytest

from macropanel.llm.__main__ import main
from macropanel.llm.jobs import JOBS


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_output(spark, sample_dir, sample_texts, tmp_path):
    main(["document_fingerprints", sample_dir, str(tmp_path / "out")])
    fingerprints = dict(spark.read.parquet(str(tmp_path / "out")).collect())
    paragraphs = {
        doc_id: tuple(sorted(filter(None, text.split("\n"))))
        for doc_id, text in sample_texts.items()
    }
    pairs = {(paragraphs[doc_id], fingerprints[doc_id]) for doc_id in sample_texts}
    assert (
        len(pairs)
        == len(set(paragraphs.values()))
        == len(set(fingerprints.values()))
        < len(sample_texts)
    )
