"""Catalog queries over the fetched result lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchscope.operators import catalog
from searchscope.sources import read_table

# Seed that makes the featured-title pick reproducible.
TRENDING_SEED = "42"


def unify_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Movie, tv and person results on one shape."""
    return catalog.unify_catalog(read_table(spark, root, "catalog_results"))


UNIFY_CATALOG_SQL = """
SELECT snapshot_id, position, list_name, id,
  CASE WHEN searchType = 'person' THEN profile_path ELSE poster_path END AS image,
  CASE WHEN searchType = 'movie' THEN title ELSE name END AS title, searchType
FROM catalog_results WHERE searchType IN ('movie', 'tv', 'person')
"""


def catalog_with_artwork(spark: SparkSession, root: str) -> DataFrame:
    """Results the site would display."""
    return (catalog.with_artwork(read_table(spark, root, "catalog_results"))
            .select("snapshot_id", "position", "list_name", "id", "poster_path", "profile_path"))


CATALOG_WITH_ARTWORK_SQL = """
SELECT snapshot_id, position, list_name, id, poster_path, profile_path FROM catalog_results
WHERE (list_name = 'similar' AND poster_path IS NOT NULL)
   OR (list_name <> 'similar' AND (length(poster_path) > 0 OR length(profile_path) > 0))
"""


def pick_one_trending(spark: SparkSession, root: str) -> DataFrame:
    """One reproducible random item from each trending list."""
    return catalog.pick_one(read_table(spark, root, "catalog_results"), TRENDING_SEED)


PICK_ONE_TRENDING_SQL = f"""
SELECT snapshot_id, searchType, position, id, title FROM (
  SELECT snapshot_id, searchType, position, id,
         CASE WHEN length(title) > 0 THEN title ELSE name END AS title,
         row_number() OVER (PARTITION BY snapshot_id
           ORDER BY md5('{TRENDING_SEED}' || '|' || CAST(id AS VARCHAR)), position) AS rn
  FROM catalog_results WHERE list_name = 'trending') WHERE rn = 1
"""


def catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """Display fields of every catalog result."""
    return catalog.catalog_report(read_table(spark, root, "catalog_results"))


CATALOG_REPORT_SQL = """
WITH c AS (SELECT *, CASE WHEN length(release_date) > 0 THEN release_date
                          WHEN length(first_air_date) > 0 THEN first_air_date END AS dt
           FROM catalog_results)
SELECT snapshot_id, position,
  CASE WHEN length(title) > 0 THEN title ELSE name END AS display_title,
  split_part(dt, '-', 1) AS year,
  CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN strftime(try_strptime(dt, '%Y-%m-%d'), '%B %-d, %Y') END AS long_date,
  CASE WHEN adult THEN '18+' ELSE 'PG-13' END AS rating,
  CASE WHEN length(overview) <= 200 THEN overview ELSE substr(overview, 1, 200) || '...' END
    AS overview_short,
  upper(substr(replace(list_name, '_', ' '), 1, 1)) || substr(replace(list_name, '_', ' '), 2)
    AS list_label
FROM c
"""


def catalog_item_appearances(spark: SparkSession, root: str) -> DataFrame:
    """How often and how high each item appears in the browse lists."""
    return catalog.item_appearances(read_table(spark, root, "catalog_results"))


CATALOG_ITEM_APPEARANCES_SQL = """
SELECT searchType, id, COUNT(DISTINCT snapshot_id) AS lists, COUNT(DISTINCT list_name) AS list_names,
       min(position) AS best_position, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM catalog_results WHERE list_name <> 'search' GROUP BY searchType, id
"""


def search_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of search requests per type and day that returned results."""
    return catalog.search_success_rate(read_table(spark, root, "api_requests"),
                                       read_table(spark, root, "catalog_results"))


SEARCH_SUCCESS_RATE_SQL = """
WITH r AS (SELECT request_id, split_part(route, '/', 5) AS searchType,
                  CAST(requested_at AS DATE) AS day FROM api_requests
           WHERE method = 'GET' AND route IN ('/api/v1/search/movie', '/api/v1/search/tv',
                                              '/api/v1/search/person')),
s AS (SELECT DISTINCT snapshot_id FROM catalog_results WHERE list_name = 'search')
SELECT searchType, day, COUNT(*) AS requests, COUNT(s.snapshot_id) AS with_results,
       COUNT(s.snapshot_id) / COUNT(*) AS rate
FROM r LEFT JOIN s ON s.snapshot_id = r.request_id GROUP BY 1, 2
"""


def resolve_searches(spark: SparkSession, root: str) -> DataFrame:
    """History entries logged for answered searches of known users."""
    return catalog.resolve_searches(read_table(spark, root, "api_requests"),
                                    read_table(spark, root, "catalog_results"),
                                    read_table(spark, root, "accounts"))


RESOLVE_SEARCHES_SQL = """
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY position) rn
                          FROM catalog_results WHERE list_name = 'search') WHERE rn = 1),
r AS (SELECT *, split_part(route, '/', 5) AS st FROM api_requests
      WHERE method = 'GET' AND route IN ('/api/v1/search/movie', '/api/v1/search/tv',
                                         '/api/v1/search/person')
        AND userId IN (SELECT _id FROM accounts))
SELECT r.request_id, r.userId, h.id,
       CASE WHEN r.st = 'person' THEN h.profile_path ELSE h.poster_path END AS image,
       CASE WHEN r.st = 'movie' THEN h.title ELSE h.name END AS title,
       r.st AS searchType, r.query AS keyword, r.requested_at AS createdAt
FROM r JOIN h ON h.snapshot_id = r.request_id
"""


def failing_queries(spark: SparkSession, root: str) -> DataFrame:
    """Queries that found nothing, with the rewrite that most often worked."""
    return catalog.failing_queries(read_table(spark, root, "api_requests"),
                                   read_table(spark, root, "catalog_results"))


FAILING_QUERIES_SQL = r"""
WITH q AS (SELECT request_id, requested_at, userId, split_part(route, '/', 5) AS searchType,
                  lower(regexp_replace(query, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS query
           FROM api_requests
           WHERE method = 'GET' AND route IN ('/api/v1/search/movie', '/api/v1/search/tv',
                                              '/api/v1/search/person')),
r AS (SELECT q.*, s.snapshot_id IS NULL AS failed FROM q
      LEFT JOIN (SELECT DISTINCT snapshot_id FROM catalog_results WHERE list_name = 'search') s
      ON s.snapshot_id = q.request_id WHERE length(q.query) > 0),
n AS (SELECT *, lead(requested_at) OVER w AS next_at, lead(query) OVER w AS next_query,
             lead(failed) OVER w AS next_failed
      FROM r WHERE userId IS NOT NULL
      WINDOW w AS (PARTITION BY userId, searchType ORDER BY requested_at, request_id)),
w AS (SELECT searchType, query, next_query, COUNT(*) AS times FROM n
      WHERE failed AND NOT next_failed AND next_query <> query
        AND next_at <= requested_at + INTERVAL 30 MINUTE GROUP BY 1, 2, 3),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY searchType, query
                                                  ORDER BY times DESC, next_query) AS rn FROM w)
      WHERE rn = 1),
a AS (SELECT searchType, query, COUNT(*) AS requests,
             CAST(SUM(CASE WHEN failed THEN 1 ELSE 0 END) AS BIGINT) AS failed,
             COUNT(DISTINCT CASE WHEN failed THEN userId END) AS users FROM r GROUP BY 1, 2)
SELECT a.searchType, a.query, a.requests, a.failed, a.users, b.next_query AS suggestion
FROM a LEFT JOIN b ON b.searchType = a.searchType AND b.query = a.query WHERE a.failed > 0
"""
