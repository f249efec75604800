"""Exact copies against their SQL over whole tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from starmart.llm.exact_copies import EXACT_COPIES_SQL, run_exact_copies


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_exact_copies_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(run_exact_copies(spark, source), source, EXACT_COPIES_SQL)
