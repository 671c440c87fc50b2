"""Test that queries with reference SQL match it and avoid cross joins and per-row Python UDFs."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_rows, plans_run, run_reference_sql
from threadlake import catalog, plain_sql

QUERIES = catalog.queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in plain_sql.names()]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with plans_run(spark) as plans:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_reference_sql(name, data_dir)
        )
    assert plans and not re.search(
        "NestedLoop|Cartesian|BatchEvalPython", "".join(plans)
    )
