"""Every query that has reference SQL must return the same rows as that SQL."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from nestloom import queries
from tests import odd_catalogue
from tests.support import assert_same_rows, run_sql, write_tables


def _discover_queries_with_sql():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            query_module = import_module(module.name.removesuffix("_sql"))
            sql_module = import_module(module.name)
            for name, query in vars(query_module).items():
                if sql := getattr(sql_module, f"{name.upper()}_SQL", None):
                    yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), odd_catalogue.build_all_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle on tables this small."""

    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], case["tables"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(results, folders, tables, query, sql):
    actual = results.pop((query, tables)).result()
    expected = run_sql(folders[tables], sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert tables == "empty" or len(actual) > 0
