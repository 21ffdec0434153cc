"""Which sides of a join are sent to all tasks."""

import pytest

from starforge.llm.words import small_side


@pytest.mark.parametrize("rows, join", [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")])
def test_only_small_tables_are_broadcast(spark, rows, join):
    side = small_side(spark.range(rows), max_rows=10)
    joined = spark.range(1000).join(side, "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert [j for j in ("BroadcastHashJoin", "SortMergeJoin") if j in plan] == [join]
    assert joined.count() == rows
