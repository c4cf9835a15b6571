import os
import tempfile

import pytest

from dqaudit.plans import jobs
from dqaudit.plans.sql import reference_names
from tests.reference import compare, store_audit


@pytest.fixture(scope="module")
def stored(spark, tiny_dir):
    return store_audit(spark, tiny_dir, tempfile.mkdtemp(prefix="dqaudit-test-"))


@pytest.mark.parametrize("name", [n for n in reference_names() if hasattr(jobs, n)])
def test_job_matches_reference_sql(spark, tiny_dir, stored, name):
    got, want = compare(getattr(jobs, name)(spark, tiny_dir), tiny_dir, name, stored)
    assert got == want


ODD_ROW_JOBS = ["audit_full_run", "mark_duplicates", "issue_summary", "remediation_cycle", "owner_backlog", "reconcile_duplicates"]


def test_jobs_match_reference_sql_on_odd_rows(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    stored = store_audit(spark, odd, scratch)
    for name in ODD_ROW_JOBS:
        got, want = compare(getattr(jobs, name)(spark, odd), odd, name, stored)
        assert got == want, name
