"""Each query with reference SQL returns exactly what the SQL returns (DuckDB), as a multiset."""

from __future__ import annotations

import pytest

from ingot.plans import patients, reports


def test_readmission_cohort_is_sorted_youngest_first_nulls_last(spark, data_root):
    ages = [r.age for r in patients.readmission_cohort(spark, f"{data_root}/odd").collect()]
    known = [a for a in ages if a is not None]
    assert known == sorted(known)
    assert all(a is None for a in ages[len(known):])
