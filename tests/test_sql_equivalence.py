"""Every query that has a SQL statement returns exactly the statement's rows.

The statements run in DuckDB over the same Parquet tables; rows are compared
as multisets, column names and order included.  ``odd`` carries nulls,
repeated rows and repeated keys; ``sf0.001`` is the smallest clean scale.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_matches_sql

MODULES = ["profile", "activity", "cursor", "history", "accounts", "catalog", "jobs", "streams",
           "sketches"]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(f"searchscope.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                query = attr[: -len("_SQL")].lower()
                if callable(getattr(module, query, None)):
                    cases.append(pytest.param(module, query, id=f"{name}.{query}"))
    return cases


CASES = _cases()


def test_every_module_has_statements():
    assert len(CASES) >= 55


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,query", CASES)
def test_query_matches_sql(spark, data_dir, dataset, module, query):
    root = os.path.join(data_dir, dataset)
    df = getattr(module, query)(spark, root)
    assert_matches_sql(df, root, getattr(module, f"{query.upper()}_SQL"))
