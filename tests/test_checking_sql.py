"""Each report with checking SQL returns the same rows as DuckDB over the same tables.

Checking SQL lives beside each report as ``<REPORT_NAME>_SQL``; this test
finds every such constant and compares the multisets of rows, on the regular
tables and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_dir, duck_for, duck_rows, spark_rows

MODULES = (
    "strata.plans.cleaning",
    "strata.plans.keys",
    "strata.plans.history",
    "strata.plans.gold",
    "strata.plans.layers",
    "strata.plans.stays",
)


def _cases():
    for module_name in MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    yield pytest.param(module_name, name, attr, id=name)


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,name,attr", CASES)
def test_matches_checking_sql(spark, folder, module_name, name, attr):
    module = importlib.import_module(module_name)
    folder_path = data_dir(folder)
    con = duck_for(folder_path)
    expected = duck_rows(con, getattr(module, attr))
    actual = spark_rows(getattr(module, name)(spark, folder_path))
    assert len(actual) == len(expected)
    assert actual == expected
