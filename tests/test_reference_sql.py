"""Each table job against reference SQL run by DuckDB on the same tables."""

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from tidelake.operators import clients as cl
from tidelake.operators import lake_queries as lq


@pytest.mark.parametrize("rows_per_task", [7, 50])
def test_heavily_salted_q3_still_matches(spark, odd_root, rows_per_task):
    from tidelake.functions.rules import standardize
    from tidelake.sources.tables import read_table

    tx = standardize(read_table(spark, odd_root, "transacciones"))
    cl = standardize(read_table(spark, odd_root, "clientes"))
    df = lq.sales_with_clients(tx, cl, rows_per_task=rows_per_task)
    assert_same_rows(df.collect(), duckdb_rows(odd_root, lq.SALES_WITH_CLIENTS_SQL))
