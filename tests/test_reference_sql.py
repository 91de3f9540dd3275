"""Queries against their reference SQL, on the small tables and on the odd copy (nulls, repeats)."""

import os

import pytest

from tillroll.plans import loyalty, profile, quality, warehouse
from tillroll.plans.reference_sql import REFERENCE_SQL

from oracle import assert_same_rows, duckdb_rows

MODULES = [quality, profile, loyalty, warehouse]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    cols, rows = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert_same_rows(_query(name)(spark, data_dir), cols, rows)
