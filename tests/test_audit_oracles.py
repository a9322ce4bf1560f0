"""Audits against independent DuckDB statements, on the smallest data set and the odd set."""

from __future__ import annotations

import pytest

from orderlake import jobs
from orderlake.plans import audits
from tests.oracle import assert_same_rows

CASES = {
    name.removesuffix("_SQL").lower(): sql
    for name, sql in vars(audits).items()
    if name.endswith("_SQL") and not name.startswith("_") and name not in {"EVENT_TIME_SQL", "LATEST_EVENT_SQL"}
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_audit_matches_oracle(spark, request, name, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, CASES[name])
