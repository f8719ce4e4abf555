"""How whole jobs arrange their stages."""

from __future__ import annotations

import threading

import pytest

from tokendesk.plans import jobs


def test_stages_that_need_only_clean_trades_run_side_by_side(spark, tmp_path, monkeypatch):
    meeting = threading.Barrier(4, timeout=30)  # fails unless all four stages are under way at once
    for name in ("run_extract", "run_clean", "run_case_intake"):
        monkeypatch.setattr(jobs, name, lambda *args, **options: None)
    for name in ("run_flash", "run_tax", "run_aml", "run_cases"):
        monkeypatch.setattr(jobs, name, lambda *args, **options: meeting.wait())
    for name in ("_read", "_summaries"):
        monkeypatch.setattr(jobs, name, lambda *args: spark.range(1))
    assert jobs.nightly_desk_run(spark, str(tmp_path)).count() == 1


def test_a_failed_stage_fails_the_job():
    def fails() -> None:
        raise ValueError("no trades")

    done = []
    with pytest.raises(ValueError, match="no trades"):
        jobs._at_once(fails, lambda: done.append(True))
    assert done
