"""Check that every query handles empty tables and has a scalable execution plan."""

from concurrent.futures import ThreadPoolExecutor

from hopline import queries
from hopline.plans.scratch import scratch_scope
from tests.support.plans import checking_plans, scalable


def test_queries_handle_empty_tables_and_have_scalable_plans(spark, empty_data):
    def run_query(query) -> list[tuple]:
        with scratch_scope(spark):
            return [
                tuple(row) for row in scalable(query(spark, empty_data.path)).collect()
            ]

    with checking_plans(), ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(
                queries.discover_queries(),
                pool.map(run_query, queries.discover_queries().values()),
            )
        )

    assert {name: rows for name, rows in results.items() if rows} == {
        "feed_row_counts": [(True, "", 0, 0, 0)],
        "approx_corpus_distincts": [(True, "", 0, 0, 0, 0)],
    }
