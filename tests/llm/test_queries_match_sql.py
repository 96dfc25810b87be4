import pytest

from quotekeep.llm import queries, queries_sql
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates"],
)
def test_query_matches_reference_sql(spark, typical_folder, query, statement):
    expected = run_sql(statement, typical_folder, "documents", "benchmark")
    assert_same_table(query(spark, typical_folder).toArrow(), expected)
