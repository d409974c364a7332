"""Activity analytics queries over the whole search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchscope.operators import activity, months, sessions, suggestions
from searchscope.plans import _sql
from searchscope.sources import read_table


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily searches, active users and first-time searchers."""
    return activity.daily_active_users(read_table(spark, root, "search_log"))


DAILY_ACTIVE_USERS_SQL = """
WITH ud AS (SELECT userid, CAST(createdat AS DATE) AS day, COUNT(*) n FROM search_log
            WHERE createdat IS NOT NULL GROUP BY 1, 2),
f AS (SELECT userid, min(day) AS first_day FROM ud GROUP BY userid)
SELECT day, CAST(SUM(n) AS BIGINT) AS searches, COUNT(*) AS users,
       CAST(SUM(CASE WHEN day = first_day THEN 1 ELSE 0 END) AS BIGINT) AS new_users
FROM ud JOIN f USING (userid) GROUP BY day
"""


def keyword_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searchers per keyword and day with the keyword's daily rank."""
    return activity.keyword_daily_trend(read_table(spark, root, "search_log"))


KEYWORD_DAILY_TREND_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY searches DESC, keyword ASC) AS INTEGER)
       AS day_rank
FROM (SELECT keyword, CAST(createdat AS DATE) AS day, COUNT(*) AS searches,
             COUNT(DISTINCT userid) AS users
      FROM search_log WHERE keyword IS NOT NULL AND createdat IS NOT NULL GROUP BY 1, 2)
"""


def time_period_mix(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searchers per search type, weekend flag and time of day."""
    return activity.time_period_mix(read_table(spark, root, "search_log"))


TIME_PERIOD_MIX_SQL = f"""
SELECT searchtype, is_weekend, time_period, COUNT(*) AS searches, COUNT(DISTINCT userid) AS users
FROM ({_sql.SEARCH_FEATURES}) GROUP BY 1, 2, 3
"""


def category_region_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly searches and searchers per region and genre."""
    return activity.category_region_monthly(
        read_table(spark, root, "search_log"), read_table(spark, root, "category_map"),
        read_table(spark, root, "user_map"), read_table(spark, root, "region_map"))


CATEGORY_REGION_MONTHLY_SQL = """
WITH s AS (SELECT userid, keyword, CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
                  CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month, COUNT(*) AS n
           FROM search_log WHERE createdat IS NOT NULL GROUP BY 1, 2, 3, 4),
c AS (SELECT DISTINCT Most_Search, category FROM category_map),
ur AS (SELECT DISTINCT u.userid, r.Region
       FROM (SELECT DISTINCT userid, location FROM user_map) u
       LEFT JOIN (SELECT DISTINCT location, Region FROM region_map) r ON r.location = u.location)
SELECT s.year, s.month, ur.Region, c.category, CAST(SUM(s.n) AS BIGINT) AS searches,
       COUNT(DISTINCT s.userid) AS users
FROM s LEFT JOIN c ON c.Most_Search = s.keyword LEFT JOIN ur ON ur.userid = s.userid
GROUP BY 1, 2, 3, 4
"""


def subscription_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Searching users, searches and mean active days per subscription tier."""
    return activity.subscription_engagement(read_table(spark, root, "search_log"),
                                            read_table(spark, root, "user_map"))


SUBSCRIPTION_ENGAGEMENT_SQL = """
WITH p AS (SELECT userid, COUNT(*) AS searches, COUNT(DISTINCT CAST(createdat AS DATE)) AS days
           FROM search_log GROUP BY userid),
t AS (SELECT DISTINCT userid, subscription_type FROM user_map)
SELECT t.subscription_type, COUNT(*) AS users, CAST(SUM(p.searches) AS BIGINT) AS searches,
       AVG(p.days) AS avg_active_days
FROM p LEFT JOIN t USING (userid) GROUP BY 1
"""


def top_searchers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty heaviest searchers and their share of all searches."""
    return activity.top_searchers(read_table(spark, root, "search_log"), 20)


TOP_SEARCHERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY searches DESC, userid ASC) AS INTEGER) AS rank,
       userid, searches, searches / (SELECT COUNT(*) FROM search_log) AS share
FROM (SELECT userid, COUNT(*) AS searches FROM search_log GROUP BY userid)
ORDER BY searches DESC, userid ASC LIMIT 20
"""


def registration_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active users and searches of each registration-month cohort."""
    return activity.registration_cohort_activity(read_table(spark, root, "search_log"),
                                                 read_table(spark, root, "user_map"))


REGISTRATION_COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT userid,
                  CASE WHEN regexp_full_match(trim(registration_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN strftime(try_strptime(trim(registration_date), '%Y-%m-%d'), '%Y-%m')
                  END AS cohort
           FROM user_map),
m AS (SELECT userid, CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
             CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month, COUNT(*) AS n
      FROM search_log WHERE createdat IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.cohort, m.year, m.month, COUNT(DISTINCT m.userid) AS active_users,
       CAST(SUM(m.n) AS BIGINT) AS searches
FROM m JOIN c USING (userid) GROUP BY 1, 2, 3
"""


def archive_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and users per event-date partition of a full archive."""
    return activity.archive_partition_counts(read_table(spark, root, "search_log"))


ARCHIVE_PARTITION_COUNTS_SQL = """
SELECT CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(createdat AS DATE)) AS INTEGER) AS day,
       COUNT(*) AS rows, COUNT(DISTINCT userid) AS users
FROM search_log GROUP BY 1, 2, 3
"""


def redelivered_searches(spark: SparkSession, root: str) -> DataFrame:
    """Searches stored again with a new ingest time after a redelivery."""
    return activity.redelivered_searches(read_table(spark, root, "search_log"))


REDELIVERED_SEARCHES_SQL = """
SELECT userid, createdat, keyword, searchtype, COUNT(*) AS copies,
       COUNT(DISTINCT cassandra_timestamp) AS ingest_times,
       min(cassandra_timestamp) AS first_ingest, max(cassandra_timestamp) AS last_ingest
FROM search_log GROUP BY userid, createdat, keyword, searchtype
HAVING COUNT(DISTINCT cassandra_timestamp) > 1
"""


def keyword_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keywords whose typed variants normalisation merges, with their counts."""
    return activity.keyword_variant_groups(read_table(spark, root, "search_log"))


KEYWORD_VARIANT_GROUPS_SQL = f"""
WITH f AS (SELECT {_sql.NORMALISED_KEYWORD} AS normalised, keyword, userid FROM search_log
           WHERE keyword IS NOT NULL),
forms AS (SELECT normalised, keyword, COUNT(*) AS n FROM f GROUP BY 1, 2),
g AS (SELECT normalised, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS searches,
             arg_min(keyword, (-n, keyword)) AS top_variant
      FROM forms GROUP BY 1 HAVING COUNT(*) > 1),
u AS (SELECT normalised, COUNT(DISTINCT userid) AS users FROM f GROUP BY 1)
SELECT g.normalised, g.variants, g.searches, u.users, g.top_variant FROM g JOIN u USING (normalised)
"""


def ingest_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, rows behind their event time, rows arriving late and the lag."""
    return activity.ingest_lag_daily(read_table(spark, root, "search_log"))


INGEST_LAG_DAILY_SQL = """
WITH l AS (SELECT CAST(createdat AS DATE) AS day,
                  epoch_us(cassandra_timestamp) - epoch_us(createdat) AS lag_us
           FROM search_log WHERE createdat IS NOT NULL AND cassandra_timestamp IS NOT NULL)
SELECT day, COUNT(*) AS rows, CAST(SUM(CASE WHEN lag_us < 0 THEN 1 ELSE 0 END) AS BIGINT)
         AS behind_rows,
       CAST(SUM(CASE WHEN lag_us > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       AVG(lag_us / 1000000.0) AS avg_lag_seconds, MAX(lag_us / 1000000.0) AS max_lag_seconds
FROM l GROUP BY day
"""


def search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits: searches without a pause of more than half an hour."""
    return sessions.search_sessions(read_table(spark, root, "search_log"))


SEARCH_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT userid, createdat, keyword, searchtype FROM search_log),
o AS (SELECT *, CASE WHEN createdat <= lag(createdat) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END
             AS opens FROM s WINDOW w AS (PARTITION BY userid ORDER BY createdat)),
n AS (SELECT *, SUM(opens) OVER (PARTITION BY userid ORDER BY createdat
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM o)
SELECT userid, min(createdat) AS session_start, max(createdat) AS session_end,
       COUNT(*) AS searches, COUNT(DISTINCT keyword) AS keywords,
       CAST(floor((epoch_us(max(createdat)) - epoch_us(min(createdat))) / 1000000) AS BIGINT)
         AS seconds
FROM n GROUP BY userid, visit
"""


def user_month_changes(spark: SparkSession, root: str) -> DataFrame:
    """Who is new, kept, back or lost each month, with the change of genre and subscription."""
    return months.user_month_changes(read_table(spark, root, "search_log"),
                                     read_table(spark, root, "category_map_monthly"),
                                     read_table(spark, root, "user_map_monthly"))


USER_MONTH_CHANGES_SQL = """
WITH d AS (SELECT userid, date_trunc('month', createdat) AS m,
                  COUNT(DISTINCT CAST(createdat AS DATE)) AS days FROM search_log GROUP BY 1, 2),
k AS (SELECT userid, date_trunc('month', createdat) AS m, keyword, COUNT(*) AS n
      FROM search_log WHERE keyword IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userid, m ORDER BY n DESC, keyword)
                     AS rn FROM k) WHERE rn = 1),
f AS (SELECT d.userid, d.m, d.days,
             (SELECT min(category) FROM category_map_monthly c
              WHERE c.Most_Search = t.keyword AND c.map_month = strftime(d.m, '%Y-%m')) AS category,
             (SELECT min(subscription_type) FROM user_map_monthly u
              WHERE u.userid = d.userid AND u.map_month = strftime(d.m, '%Y-%m')) AS subscription
      FROM d LEFT JOIN t ON t.userid = d.userid AND t.m = d.m),
c AS (SELECT userid, m FROM f UNION SELECT userid, m + INTERVAL 1 MONTH FROM f)
SELECT c.userid, strftime(c.m, '%Y-%m') AS month,
       CASE WHEN a.userid IS NULL THEN 'lost' WHEN b.userid IS NOT NULL THEN 'kept'
            WHEN c.m = (SELECT min(m) FROM f WHERE f.userid = c.userid) THEN 'new'
            ELSE 'back' END AS status,
       COALESCE(a.days, 0) AS active_days, COALESCE(b.days, 0) AS prev_active_days,
       a.category, b.category AS prev_category,
       a.subscription AS subscription_type, b.subscription AS prev_subscription_type
FROM c LEFT JOIN f a ON a.userid = c.userid AND a.m = c.m
LEFT JOIN f b ON b.userid = c.userid AND b.m = c.m - INTERVAL 1 MONTH
WHERE c.m <= (SELECT max(createdat) FROM search_log)
"""


def user_details_history(spark: SparkSession, root: str) -> DataFrame:
    """Which details each user had in which months, for reports on past months."""
    return months.details_history(read_table(spark, root, "user_map_monthly"))


USER_DETAILS_HISTORY_SQL = """
WITH v AS (SELECT map_month, row_number() OVER (ORDER BY map_month) AS place
           FROM (SELECT DISTINCT map_month FROM user_map_monthly)),
d AS (SELECT DISTINCT u.*, v.place FROM user_map_monthly u JOIN v USING (map_month)),
r AS (SELECT *, place - row_number() OVER (
        PARTITION BY userid, user_name, age, gender, location, subscription_type, registration_date
        ORDER BY place) AS run FROM d)
SELECT userid, user_name, age, gender, location, subscription_type, registration_date,
       min(map_month) AS first_month, max(map_month) AS last_month,
       max(place) = (SELECT max(place) FROM v) AS is_current
FROM r GROUP BY userid, user_name, age, gender, location, subscription_type, registration_date, run
"""


def search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every typed beginning, the keywords that most people went on to search."""
    return suggestions.search_suggestions(read_table(spark, root, "search_log"))


SEARCH_SUGGESTIONS_SQL = """
WITH k AS (SELECT searchtype, trim(lower(keyword), ' ') AS suggestion, userid FROM search_log
           WHERE searchtype IS NOT NULL),
u AS (SELECT searchtype, suggestion, COUNT(DISTINCT userid) AS users FROM k
      WHERE length(suggestion) > 0 GROUP BY 1, 2),
t AS (SELECT searchtype, substring(suggestion, 1, n) AS typed, suggestion, users
      FROM u, range(1, 21) r(n) WHERE n <= length(suggestion))
SELECT searchtype, typed, CAST(rank AS INTEGER) AS rank, suggestion, users
FROM (SELECT *, row_number() OVER (PARTITION BY searchtype, typed ORDER BY users DESC, suggestion)
             AS rank FROM t) WHERE rank <= 10
"""
