"""Every query that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from marketlens.plans import oracle, quotes, surveillance
from tests.helpers import assert_same_rows, data_root, duckdb_rows, spark_rows

MODULES = (surveillance, quotes)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle.available())
def test_matches_reference_sql(spark, name, dataset):
    tables_dir = f"{data_root()}/{dataset}"
    got = spark_rows(_job(name)(spark, tables_dir))
    want = duckdb_rows(tables_dir, oracle.sql_for(name))
    assert_same_rows(got, want)
