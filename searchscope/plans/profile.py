"""Profile queries: the monthly user profile and the steps that build it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchscope.jobs.profile import read_profiles, write_profiles
from searchscope.operators import dimensions, profile
from searchscope.plans import _sql
from searchscope.session import work_dir
from searchscope.sources import read_table

# Month folder that the profile is written to.
PROFILE_MONTH = 11


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "search_log"), read_table(spark, root, "category_map"),
            read_table(spark, root, "user_map"), read_table(spark, root, "region_map"))


def _written(spark: SparkSession, profiles: DataFrame) -> DataFrame:
    """The run month's profile, written as headered CSV and read back."""
    path = work_dir(spark, "profiles")
    write_profiles(profiles, path, PROFILE_MONTH)
    return read_profiles(spark, path, PROFILE_MONTH, profiles.schema)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top (keyword, month, weekend, period) cell with activity and dimensions."""
    return _written(spark, profile.user_profiles(*_inputs(spark, root)))


USER_PROFILES_SQL = _sql.profile_sql()


def user_profiles_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """The profile at keyword grain: each user's most searched keyword and month."""
    return _written(spark, profile.user_profiles(*_inputs(spark, root), grain="keyword"))


USER_PROFILES_BY_KEYWORD_SQL = f"""
WITH f AS (SELECT userid, keyword, d, month FROM ({_sql.SEARCH_FEATURES})),
days AS (SELECT userid, COUNT(DISTINCT d) AS Number_Active_Date FROM f GROUP BY userid),
cells AS (SELECT userid, keyword, month, COUNT(*) AS TotalSearch FROM f GROUP BY userid, keyword, month),
ranked AS (SELECT c.*, d.Number_Active_Date, printf('%.2f', d.Number_Active_Date / 30 * 100) AS Activeness,
           CAST(row_number() OVER (PARTITION BY c.userid ORDER BY TotalSearch DESC,
                keyword ASC NULLS LAST, month ASC NULLS LAST) AS INTEGER) AS Rank
           FROM cells c JOIN days d USING (userid)),
cats AS (SELECT DISTINCT Most_Search, category FROM category_map)
SELECT u.location, t.userid, t.keyword AS Most_Search, t.Number_Active_Date, t.Activeness, t.month,
       t.TotalSearch, t.Rank, c.category, u.user_name, u.age, u.gender, u.subscription_type,
       TRY_CAST(trim(u.registration_date) AS DATE) AS registration_date, r.Region, r.Time_Zone
FROM ranked t
LEFT JOIN cats c ON c.Most_Search = t.keyword
JOIN user_map u ON u.userid = t.userid
JOIN region_map r ON r.location = u.location
WHERE t.Rank = 1
"""


def user_profiles_normalised_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The profile with keywords and category keys lower-cased and trimmed."""
    return profile.user_profiles(*_inputs(spark, root), normalise=True)


USER_PROFILES_NORMALISED_KEYWORDS_SQL = _sql.profile_sql(_sql.NORMALISED_KEYWORD,
                                                         _sql.NORMALISED_CATEGORY_KEY)


def profile_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 profile rows in a fixed order."""
    return profile.preview(user_profiles(spark, root), 20)


PROFILE_PREVIEW_SQL = f"""
SELECT * FROM ({USER_PROFILES_SQL})
ORDER BY userid, location, Most_Search, Number_Active_Date, Activeness, month, is_weekend,
  time_period, TotalSearch, Rank, category, user_name, age, gender, subscription_type,
  registration_date, Region, Time_Zone NULLS LAST
LIMIT 20
"""


def active_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active calendar days per user over the whole log."""
    return profile.active_days(read_table(spark, root, "search_log"))


ACTIVE_DAYS_SQL = """
SELECT userid, COUNT(DISTINCT CAST(createdat AS DATE)) AS Number_Active_Date
FROM search_log GROUP BY userid
"""


def search_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per (user, keyword, month, weekend, period) with active days."""
    return profile.search_counts(read_table(spark, root, "search_log"))


SEARCH_COUNTS_SQL = _sql.search_counts_sql()


def rank_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every search cell ranked within its user."""
    return profile.rank_searches(profile.search_counts(read_table(spark, root, "search_log")))


RANK_SEARCHES_SQL = _sql.ranked_sql()


def top_searches_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's three highest-ranked search cells."""
    return profile.rank_searches(profile.search_counts(read_table(spark, root, "search_log")),
                                 k=3)


TOP_SEARCHES_PER_USER_SQL = f"SELECT * FROM ({_sql.ranked_sql()}) WHERE Rank <= 3"


def search_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and time-of-day features of every search."""
    return profile.with_search_features(read_table(spark, root, "search_log"))


SEARCH_TIME_FEATURES_SQL = """
SELECT userid, createdat, cassandra_timestamp, keyword, searchtype,
  CAST(dayofweek(createdat) + 1 AS INTEGER) AS Day_of_week,
  CAST(hour(createdat) AS INTEGER) AS hour_of_day,
  COALESCE(dayofweek(createdat) IN (0, 6), false) AS is_weekend,
  CASE WHEN hour(createdat) < 6 THEN 'Night' WHEN hour(createdat) < 12 THEN 'Morning'
       WHEN hour(createdat) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_period,
  CAST(createdat AS DATE) AS activity_date,
  CAST(month(createdat) AS INTEGER) AS month
FROM search_log
"""


def activeness_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per user and month: active days over 30 and over the month's true length."""
    return profile.activeness_by_month(read_table(spark, root, "search_log"))


ACTIVENESS_SCORES_SQL = """
WITH m AS (
  SELECT userid, CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month,
         COUNT(DISTINCT CAST(createdat AS DATE)) AS active_days,
         CAST(max(day(last_day(CAST(createdat AS DATE)))) AS INTEGER) AS days_in_month
  FROM search_log WHERE createdat IS NOT NULL GROUP BY 1, 2, 3)
SELECT userid, year, month, active_days, days_in_month,
       printf('%.2f', active_days / 30 * 100) AS activeness_30,
       printf('%.2f', active_days / days_in_month * 100) AS activeness_month
FROM m
"""


def unmapped_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords with no category, with their search and user counts."""
    return profile.unmapped_keywords(read_table(spark, root, "search_log"),
                                     read_table(spark, root, "category_map"))


UNMAPPED_KEYWORDS_SQL = """
SELECT keyword, COUNT(*) AS searches, COUNT(DISTINCT userid) AS users
FROM search_log s
WHERE keyword IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_map c WHERE c.Most_Search = s.keyword)
GROUP BY keyword
"""


def users_dropped_from_profile(spark: SparkSession, root: str) -> DataFrame:
    """Searching users that the profile's user or region join drops."""
    return profile.users_dropped(read_table(spark, root, "search_log"),
                                 read_table(spark, root, "user_map"),
                                 read_table(spark, root, "region_map"))


USERS_DROPPED_FROM_PROFILE_SQL = """
SELECT DISTINCT s.userid,
  CASE WHEN NOT EXISTS (SELECT 1 FROM user_map u WHERE u.userid = s.userid) THEN 'no_user'
       ELSE 'no_region' END AS reason
FROM search_log s
WHERE NOT EXISTS (SELECT 1 FROM user_map u JOIN region_map r ON r.location = u.location
                  WHERE u.userid = s.userid)
"""


def dedupe_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category map without exact repeated rows."""
    return dimensions.dedupe_categories(read_table(spark, root, "category_map"))


DEDUPE_CATEGORIES_SQL = "SELECT DISTINCT Most_Search, category FROM category_map"


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys with more than one distinct row, which multiply profile rows."""
    parts = [
        dimensions.key_conflicts(read_table(spark, root, "category_map"), "Most_Search",
                                 "category"),
        dimensions.key_conflicts(read_table(spark, root, "user_map"), "userid", "user"),
        dimensions.key_conflicts(read_table(spark, root, "region_map"), "location", "region"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'category' AS dimension, Most_Search AS key, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) AS total_rows
FROM (SELECT Most_Search, category, COUNT(*) n FROM category_map WHERE Most_Search IS NOT NULL
      GROUP BY ALL) GROUP BY Most_Search HAVING COUNT(*) > 1
UNION ALL
SELECT 'user', userid, COUNT(*), CAST(SUM(n) AS BIGINT)
FROM (SELECT userid, user_name, age, gender, location, subscription_type, registration_date,
             COUNT(*) n FROM user_map WHERE userid IS NOT NULL GROUP BY ALL)
GROUP BY userid HAVING COUNT(*) > 1
UNION ALL
SELECT 'region', location, COUNT(*), CAST(SUM(n) AS BIGINT)
FROM (SELECT location, Region, Time_Zone, COUNT(*) n FROM region_map WHERE location IS NOT NULL
      GROUP BY ALL) GROUP BY location HAVING COUNT(*) > 1
"""


def monthly_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per user and calendar month: the month's top cell and active days."""
    return profile.monthly_profiles(*_inputs(spark, root))


MONTHLY_USER_PROFILES_SQL = """
WITH f AS (SELECT userid, CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
                  CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month, keyword,
                  COALESCE(dayofweek(createdat) IN (0, 6), false) AS is_weekend,
                  CASE WHEN hour(createdat) < 6 THEN 'Night' WHEN hour(createdat) < 12 THEN 'Morning'
                       WHEN hour(createdat) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_period,
                  CAST(createdat AS DATE) AS d
           FROM search_log WHERE createdat IS NOT NULL),
days AS (SELECT userid, year, month, COUNT(DISTINCT d) AS Number_Active_Date,
                max(day(last_day(d))) AS len FROM f GROUP BY 1, 2, 3),
cells AS (SELECT userid, year, month, keyword, is_weekend, time_period, COUNT(*) AS TotalSearch
          FROM f GROUP BY ALL),
ranked AS (SELECT c.*, d.Number_Active_Date, d.len,
                  CAST(row_number() OVER (PARTITION BY c.userid, c.year, c.month
                       ORDER BY TotalSearch DESC, keyword ASC NULLS LAST, is_weekend ASC NULLS LAST,
                                time_period ASC NULLS LAST) AS INTEGER) AS Rank
           FROM cells c JOIN days d USING (userid, year, month)),
cats AS (SELECT DISTINCT Most_Search, category FROM category_map)
SELECT u.location, t.userid, t.year, t.month, t.keyword AS Most_Search, t.Number_Active_Date,
       printf('%.2f', t.Number_Active_Date / 30 * 100) AS Activeness,
       printf('%.2f', t.Number_Active_Date / t.len * 100) AS Activeness_month,
       t.is_weekend, t.time_period, t.TotalSearch, t.Rank, c.category, u.user_name, u.age,
       u.gender, u.subscription_type, TRY_CAST(trim(u.registration_date) AS DATE) AS registration_date,
       r.Region, r.Time_Zone
FROM ranked t
LEFT JOIN cats c ON c.Most_Search = t.keyword
JOIN user_map u ON u.userid = t.userid
JOIN region_map r ON r.location = u.location
WHERE t.Rank = 1
"""
