"""Queries whose results come from a model learned from the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from searchscope.operators import recommend, retention
from searchscope.sources import read_table

# The day from which users are judged quiet or not.
AS_OF = dt.datetime(2024, 10, 25)


def predict_quiet_users(spark: SparkSession, root: str) -> DataFrame:
    """How likely each user is not to search in the coming week."""
    return retention.predict_quiet_users(read_table(spark, root, "search_log"),
                                         read_table(spark, root, "user_map"), AS_OF)


def quiet_user_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the predicted quiet users match the week that followed."""
    return retention.quiet_quality(read_table(spark, root, "search_log"),
                                   read_table(spark, root, "user_map"), AS_OF)


def recommend_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ten titles per user that they have not searched yet."""
    return recommend.recommend_titles(read_table(spark, root, "search_documents"))
