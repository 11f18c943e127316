"""Check each query that has a reference SQL statement against that statement on sample, dirty and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placewise.cli import get_builtin_queries
from placewise.queries.sql import list_statement_names
from tests.building import create_dirty_data_folder, create_data_folder
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    data_dirs = {
        "sample": sample_data,
        "awkward": create_dirty_data_folder(tmp_path_factory.mktemp("awkward")),
        "empty": create_data_folder(tmp_path_factory.mktemp("empty")),
    }

    def compare_with_sql(name: str, data: str) -> None:
        assert_matches_sql(
            get_builtin_queries()[name](spark, data_dirs[data]), name, data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
