"""Queries without a plain SQL definition return the expected row count on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closequarters.queries.catalog import QUERIES
from closequarters.queries.definitions import has_plain_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_plain_sql(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, which run concurrently because each is small."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_empty_tables(results, name, data):
    always_has_a_row = name == "encounter_summary"
    assert results[name, data].result().num_rows == int(always_has_a_row)
