"""The command line runs any job on a folder of extracts."""

import pytest

from erario.__main__ import _job_names, main

from conftest import data_dir


def test_job_names_cover_the_end_to_end_runs():
    names = _job_names()
    assert {"nightly_run", "build_marts", "ingest_all_extracts", "dm_fuente"} <= set(names)


def test_runs_a_job_and_prints_it(spark, capsys):
    main(["dm_fuente", data_dir("sf0.001"), "--show", "3"])
    out = capsys.readouterr().out
    assert "fuente_siaf" in out and "desc_fuente" in out


def test_rejects_a_window_for_jobs_without_one(spark):
    with pytest.raises(SystemExit):
        main(["dm_fuente", data_dir("sf0.001"), "--from", "2024"])
