"""Tests that each catalog query with a SQL equivalent matches that SQL run in DuckDB.

The reference SQL for a query ``name`` in a package's ``queries`` module is ``NAME`` in the sibling ``sql`` module.
"""

import importlib
import re
from importlib.util import find_spec

import pytest

from offerscore.catalog import discover_queries
from tests.support import assert_same_rows, physical_plan


def get_queries_with_sql():
    for full_name, query in discover_queries().items():
        package, name = full_name.split(".")
        module_name = f"offerscore.{package}.sql"
        if find_spec(module_name) and (
            statement := getattr(
                importlib.import_module(module_name), name.upper(), None
            )
        ):
            yield pytest.param(query, statement, id=full_name)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_query_matches_reference_sql_and_has_scalable_plan(
    spark, data_dir, duck, query, statement, capsys
):
    expected = duck.sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        physical_plan(result_df, capsys),
    )
    assert_same_rows(result_df, expected)
