"""The command line runs named jobs and the cleansing job."""

from __future__ import annotations

import json
import tempfile

from carelake.__main__ import main


def test_list_and_job(spark, raw_dir, capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "run_cleansing" in names and "avg_stay_by_diagnosis" in names
    out = tempfile.mkdtemp(prefix="carelake-cli-") + "/report"
    main(["job", "mortality_rate_by_age", raw_dir, "--out", out])
    assert spark.read.parquet(out).count() == 3


def test_cleanse(spark, raw_dir, capsys):
    out = tempfile.mkdtemp(prefix="carelake-cli-")
    main(["cleanse", raw_dir, out, "--cluster-labs"])
    text = capsys.readouterr().out
    summary = json.loads(text[:text.index("\n}") + 2])
    assert set(summary["rows_written"]) == {"admissions", "patients", "diagnoses_icd",
                                            "labevents", "icustays"}
    assert spark.read.parquet(summary["outputs"]["admissions"]).count() == \
        summary["rows_written"]["admissions"]


def test_publish(spark, raw_dir, capsys):
    main(["publish", raw_dir, "--database", "clinical"])
    assert "row_count" in capsys.readouterr().out
    assert spark.table("clinical.avg_stay_by_admission_type").count() > 0
