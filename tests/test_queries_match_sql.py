"""Compare each query that has an exact result with its reference SQL on sample, edge-case and empty tables."""

import pytest

from perilune.crosscheck import has_sql
from perilune.queries import all_queries
from tests.support import UNSCALABLE_OPERATOR_PATTERN, assert_same_rows


@pytest.mark.parametrize(
    "query_name", [name for name in all_queries() if has_sql(name)]
)
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(query_runs, query_name, folder):
    plan, actual, expected = query_runs[query_name, folder].result()

    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    assert (actual.num_rows == 0) == (folder == "empty")
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
