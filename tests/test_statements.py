"""Every query that SQL can state, against that statement: on sample data, on odd rows and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmatlas.queries import releases, streams
from firmatlas.queries.catalog import get_all_queries
from firmatlas.queries.statements import has_statement, build_statement
from tests.support.rows import assert_same_rows, collect_rows

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
QUERIES_WITH_STATEMENTS = [
    query for name, query in get_all_queries().items() if has_statement(name)
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """The selected cases, started ahead in threads, as each one alone leaves most cores idle."""

    def run(query, folder):
        result = query(spark, folder)
        return result.dtypes, collect_rows(result)

    futures = {}
    with ThreadPoolExecutor(4) as together, ThreadPoolExecutor(1) as in_turn:
        for case in (
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ):
            query, folder = case["query"], request.getfixturevalue(case["data"]).folder
            registers_with_session = (
                query is releases.published_table_query
                or query.__module__ == streams.__name__
            )
            futures[query, folder] = (
                in_turn if registers_with_session else together
            ).submit(run, query, folder)
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize(
    "query", QUERIES_WITH_STATEMENTS, ids=lambda query: query.__name__
)
def test_query_returns_what_its_statement_says(outcomes, query, data):
    types, rows = outcomes[query, data.folder].result()
    expected = data.duck.execute(build_statement(query.__name__))

    assert types == [
        (name, SPARK_TYPES.get(str(kind), str(kind).lower()))
        for name, kind, *_ in expected.description
    ]
    assert_same_rows(rows, expected.fetchall())
