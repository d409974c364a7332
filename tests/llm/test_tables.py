"""Helpers that the operators share."""

from pyspark.sql import functions as F

from searchscope.llm.tables import in_share


def test_a_tiny_share_of_a_huge_table_is_not_empty(spark):
    rows = spark.range(50_000_000)
    assert 0 < rows.where(in_share(F.col("id"), 4e-7)).count() < 60
    assert spark.range(1000).where(in_share(F.col("id"), 2.0)).count() == 1000
