import pytest

from cellgauge.llm import queries, queries_sql
from tests.llm.support import run_sql
from tests.support import assert_same_rows, get_data_dir

CASES = [
    (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    (queries.boilerplate_free_texts, queries_sql.BOILERPLATE_FREE_TEXTS),
    (queries.backoff_scores, queries_sql.BACKOFF_SCORES),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, query, sql):
    assert_same_rows(
        query(spark, get_data_dir("sf0.01")).toArrow(), run_sql(sql, "sf0.01")
    )
