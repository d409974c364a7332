"""SQL fragments shared by the DuckDB statements of the queries."""

# Per-row search features in DuckDB terms (DuckDB numbers weekdays 0-6 from Sunday).
SEARCH_FEATURES = """
SELECT *,
  CAST(createdat AS DATE) AS d,
  CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month,
  COALESCE(dayofweek(createdat) IN (0, 6), false) AS is_weekend,
  CASE WHEN hour(createdat) < 6 THEN 'Night' WHEN hour(createdat) < 12 THEN 'Morning'
       WHEN hour(createdat) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_period
FROM search_log
"""

CELL_RANK_ORDER = ("TotalSearch DESC, keyword ASC NULLS LAST, month ASC NULLS LAST, "
                   "is_weekend ASC NULLS LAST, time_period ASC NULLS LAST")


def search_counts_sql(keyword_expr: str = "keyword") -> str:
    return f"""
WITH f AS (SELECT userid, {keyword_expr} AS keyword, d, month, is_weekend, time_period
           FROM ({SEARCH_FEATURES})),
days AS (SELECT userid, COUNT(DISTINCT d) AS Number_Active_Date FROM f GROUP BY userid),
cells AS (SELECT userid, keyword, month, is_weekend, time_period, COUNT(*) AS TotalSearch
          FROM f GROUP BY userid, keyword, month, is_weekend, time_period)
SELECT c.userid, c.keyword, c.month, c.is_weekend, c.time_period, d.Number_Active_Date,
       printf('%.2f', d.Number_Active_Date / 30 * 100) AS Activeness, c.TotalSearch
FROM cells c JOIN days d USING (userid)
"""


def ranked_sql(keyword_expr: str = "keyword") -> str:
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY userid ORDER BY {CELL_RANK_ORDER}) AS INTEGER) AS Rank
FROM ({search_counts_sql(keyword_expr)})
"""


def profile_sql(keyword_expr: str = "keyword", category_key: str = "Most_Search") -> str:
    return f"""
WITH top AS (SELECT * FROM ({ranked_sql(keyword_expr)}) WHERE Rank = 1),
cats AS (SELECT DISTINCT {category_key} AS Most_Search, category
         FROM (SELECT DISTINCT Most_Search, category FROM category_map))
SELECT u.location, t.userid, t.keyword AS Most_Search, t.Number_Active_Date, t.Activeness,
       t.month, t.is_weekend, t.time_period, t.TotalSearch, t.Rank, c.category,
       u.user_name, u.age, u.gender, u.subscription_type,
       TRY_CAST(trim(u.registration_date) AS DATE) AS registration_date, r.Region, r.Time_Zone
FROM top t
LEFT JOIN cats c ON c.Most_Search = t.keyword
JOIN user_map u ON u.userid = t.userid
JOIN region_map r ON r.location = u.location
"""


NORMALISED_KEYWORD = "lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g'))"
NORMALISED_CATEGORY_KEY = "lower(regexp_replace(Most_Search, '^\\s+|\\s+$', '', 'g'))"
