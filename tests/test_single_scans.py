"""Reports that read the encoded table once."""

from __future__ import annotations

import contextlib
import io

import pytest

from canvass.plans import breakdowns, reports


@pytest.mark.parametrize("job", [reports.treatment_by_gender, reports.outcomes_by_days_indoors, breakdowns.group_sem])
def test_the_table_is_scanned_once(spark, small_dir, job):
    result = job(spark, small_dir)
    result.collect()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        result.explain()
    lines = plan.getvalue().splitlines()
    # Plans also list what was planned at first; only scans that ran stand below a step with a number.
    scans = [scan for above, scan in zip(lines, lines[1:], strict=False) if "coded_responses" in scan and "FileScan" in scan and "*(" in above]
    assert len(scans) == 1, plan.getvalue()
