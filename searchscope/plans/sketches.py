"""Approximate analytics queries over the whole search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchscope.operators import sketches
from searchscope.sources import read_table


def approx_distinct_users_per_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Searches and approximate distinct searchers per keyword."""
    return sketches.approx_users_per_keyword(read_table(spark, root, "search_log"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Searches and approximate distinct users per day."""
    return sketches.approx_daily_users(read_table(spark, root, "search_log"))


def approx_keyword_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Keywords taking at least 1% of searches, counted within 0.1% of all searches."""
    return sketches.heavy_hitters(read_table(spark, root, "search_log"), 0.01, 0.001)


def co_searched_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs searched by the same user on the same day."""
    from searchscope.operators.cooccurrence import co_searched_keywords as pairs
    return pairs(read_table(spark, root, "search_log"))


CO_SEARCHED_KEYWORDS_SQL = """
WITH f AS (SELECT DISTINCT userid, CAST(createdat AS DATE) AS day, keyword FROM search_log
           WHERE keyword IS NOT NULL AND createdat IS NOT NULL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, COUNT(*) AS user_days,
       COUNT(DISTINCT a.userid) AS users
FROM f a JOIN f b ON a.userid = b.userid AND a.day = b.day AND a.keyword < b.keyword
GROUP BY 1, 2
"""


def predict_keyword_category(spark: SparkSession, root: str) -> DataFrame:
    """Predicted categories for searched keywords missing from the category map."""
    from searchscope.operators.classify import predict_categories
    return predict_categories(read_table(spark, root, "search_log"),
                              read_table(spark, root, "category_map"))


def profile_with_predicted_categories(spark: SparkSession, root: str) -> DataFrame:
    """The monthly user profile with null categories filled from the keyword model."""
    from searchscope.operators.classify import fill_categories, predict_categories
    from searchscope.operators.profile import user_profiles
    log, cats = read_table(spark, root, "search_log"), read_table(spark, root, "category_map")
    prof = user_profiles(log, cats, read_table(spark, root, "user_map"),
                         read_table(spark, root, "region_map"))
    return fill_categories(prof, predict_categories(log, cats))


def co_searched_keywords_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs searched by one user on one day, typed variants counted as one keyword."""
    from pyspark.sql import functions as F

    from searchscope.functions.text import normalise_keyword
    from searchscope.operators.cooccurrence import co_searched_keywords as pairs
    log = read_table(spark, root, "search_log")
    return pairs(log.withColumn("keyword", normalise_keyword(F.col("keyword"))))


CO_SEARCHED_KEYWORDS_NORMALISED_SQL = """
WITH f AS (SELECT DISTINCT userid, CAST(createdat AS DATE) AS day,
                  lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS keyword
           FROM search_log WHERE keyword IS NOT NULL AND createdat IS NOT NULL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, COUNT(*) AS user_days,
       COUNT(DISTINCT a.userid) AS users
FROM f a JOIN f b ON a.userid = b.userid AND a.day = b.day AND a.keyword < b.keyword
GROUP BY 1, 2
"""
