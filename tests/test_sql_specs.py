"""Every query with a SQL statement returns exactly the rows DuckDB computes from it,
on the regular tables and on the odd ones (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from conftest import DATA
from sqlcheck import diff, duck
from starloom import jobs
from starloom.plans.sql_specs import QUERY_SQL

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {r: duck(f"{DATA}/{r}") for r in ROOTS if os.path.isdir(f"{DATA}/{r}")}


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_sql(spark, cons, root, name):
    if root not in cons:
        pytest.skip(f"{root} tables not present")
    assert diff(getattr(jobs, name)(spark, f"{DATA}/{root}"), cons[root], QUERY_SQL[name]) == ""
