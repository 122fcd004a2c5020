"""Files: tab-separated tables, N-Triples folders, the one-file-per-root sink, jobs."""

from __future__ import annotations

import gzip
import os

import pytest

from rdfsplit.plans import jobs

from .helpers import lines_df


def test_split_job_writes_every_stage(spark, tmp_folder):
    # Made-up extract lines for the test; the last one is broken on purpose.
    values = [
        "# extract",
        "<http://e/patient/1> <http://e/cdm#demography> <http://e/demo/1> .",
        '<http://e/demo/1> <http://e/cdm#age> "42"^^<http://t/int> .',
        "<http://e/other> <http://e/p> <http://e/x> .",
        "broken line",
    ]
    raw = lines_df(spark, values).selectExpr("'f.nt' AS file_name", "CAST(1 AS BIGINT) AS line_no", "value")
    result = jobs.split_into_entity_files(spark, raw, f"{tmp_folder}/split")
    assert (result.n_statements, result.n_assigned, result.n_unassigned, result.n_malformed) == (3, 2, 1, 1)
    for sub in ("quarantine", "edges", "roots", "id_quads", "entities", "manifest"):
        assert os.path.isdir(f"{tmp_folder}/split/{sub}")
    with open(f"{tmp_folder}/split/entities/1.nq") as f:
        assert f.read().splitlines() == [
            '<http://e/demo/1> <http://e/cdm#age> "42"^^<http://t/int> <http://e/patient/1> .',
            "<http://e/patient/1> <http://e/cdm#demography> <http://e/demo/1> <http://e/patient/1> .",
        ]
    with pytest.raises(FileExistsError):
        jobs.split_into_entity_files(spark, raw, f"{tmp_folder}/split")


def test_export_error_mode_fails_on_unassigned(spark, tmp_folder):
    values = ["<http://e/p/1> <http://e/cdm#demography> <http://e/d/1> .", "<http://e/z> <http://e/p> <http://e/y> ."]
    raw = lines_df(spark, values).selectExpr("'f' AS file_name", "CAST(1 AS BIGINT) AS line_no", "value")
    with pytest.raises(Exception, match="without owner"):
        jobs.split_into_entity_files(spark, raw, f"{tmp_folder}/split", on_unassigned="error")
