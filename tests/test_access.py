"""What one viewer sees. All rows are made up."""

import pytest

from quotaflow.operators.access import scope_to_viewer


@pytest.mark.parametrize("viewer, seen", [("ann", {1, 2, 3}), ("bob", {2}), ("cat", set()), ("nobody", set())])
def test_one_viewer(spark, viewer, seen):
    facts = spark.createDataFrame([("f", 1, "ann", 1), ("f", 2, "bob", 1), ("f", 3, None, 1)], "file_id string, row_no long, sales_rep string, sales_actual int")
    access = spark.createDataFrame([("ann", "user"), ("ann", "admin"), ("bob", "user"), ("cat", "other")], "sales_rep string, permission string")
    got = scope_to_viewer(facts, access, viewer).collect()
    assert {r["row_no"] for r in got} == seen and {r["viewer"] for r in got} <= {viewer}
