"""Every query that plain SQL can state returns what that SQL returns."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tendermill.catalog import all_queries
from tendermill.equivalent_sql import equivalent_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = equivalent_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """The selected comparisons, made side by side: on small data a query mostly waits to plan."""
    folders = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), folder, STATEMENTS[name])

    with ThreadPoolExecutor(max_workers=6) as pool:
        started = {
            (name, key): pool.submit(compare, name, folders[key])
            for name, key in selected
        }
        wait(started.values())
    return started


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


def test_every_query_says_what_it_does():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
