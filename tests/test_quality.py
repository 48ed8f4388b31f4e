"""Quality checks on tables without rows and with broken ones."""

from quarry.operators.quality import Check, dq_verify, is_complete, is_contained_in, is_non_negative, is_unique


def test_no_row_breaks_a_rule_of_an_empty_table(spark):
    checks = [Check("rows", "Error", [is_non_negative("n"), is_complete("n"), is_contained_in("s", ["a"]), is_unique("n")])]
    rows = spark.createDataFrame([(-1, "a"), (None, "b"), (2, None), (2, "a")], "n int, s string")
    assert {r.constraint_status for r in dq_verify(rows.limit(0), checks).collect()} == {"Success"}
    assert {r.constraint_status for r in dq_verify(rows, checks).collect()} == {"Failure"}
