"""Compare every query expressible in SQL with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, run_sql

MODULES = (
    "features",
    "manifests",
    "splits",
    "history",
    "trials",
    "models",
    "serving",
    "streams",
)


def find_queries_with_sql():
    """Yield (query, sql) for each query with a matching uppercase constant in its companion SQL module."""
    for name in MODULES:
        module = import_module(f"coppice.plans.{name}")
        sql_module = import_module(f"coppice.plans.{name}_sql")
        for constant, sql in vars(sql_module).items():
            query = getattr(module, constant.lower(), None)
            if (
                constant.isupper()
                and getattr(query, "__module__", None) == module.__name__
            ):
                yield query, sql


CASES = [
    pytest.param(
        query, sql, dataset, id=f"{query.__name__}-{dataset.removesuffix('_dir')}"
    )
    for query, sql in find_queries_with_sql()
    for dataset in ("small_dir", "awkward_dir", "no_rows_dir", "no_models_dir")
    if dataset != "no_models_dir" or "environments" in sql or "model_versions" in sql
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Return a future for each selected case. Cases run concurrently because a single query leaves most cores idle."""

    def run_query(query, dataset, data_dir):
        session = spark.newSession()
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", dataset != "awkward_dir"
        )
        return query(session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, dataset): pool.submit(
                run_query, query, dataset, request.getfixturevalue(dataset)
            )
            for query, _, dataset in (case.values() for case in selected_cases)
        }


@pytest.mark.parametrize(("query", "sql", "tables"), CASES)
def test_query_matches_reference_sql(request, results, query, sql, tables):
    expected = run_sql(sql, request.getfixturevalue(tables))
    assert expected.num_rows or tables.startswith("no_")
    assert_same_rows(results[query, tables].result(), expected)
