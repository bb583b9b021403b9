"""Each query that has SQL beside its code gives the same rows as that SQL run
in DuckDB over the same tables (sf0.01 and the odd-rows copy)."""

import os

import pytest

from tests.helpers import diff, duck_bag, spark_bag
from wardlens import jobs
from wardlens.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(jobs, name)(spark, folder)
    expected = duck_bag(folder, ORACLES[name], df.columns)
    got = spark_bag(df)
    assert got == expected, diff(got, expected)
