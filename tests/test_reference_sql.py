"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from sluice.entrypoints import housing, retail
from sluice.entrypoints.reference_sql import REFERENCE_SQL
from tests.compare import as_multiset, diff, duckdb_rows
from tests.conftest import data_dir

QUERIES = {**{n: getattr(housing, n) for n in dir(housing) if n in REFERENCE_SQL},
           **{n: getattr(retail, n) for n in dir(retail) if n in REFERENCE_SQL}}


def test_every_reference_sql_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = QUERIES[name](spark, folder)
    cols, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols, f"{df.columns} != {cols}"
    got = df.collect()
    assert as_multiset(got) == as_multiset(expected), diff(got, expected)
