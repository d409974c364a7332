"""Search-history queries over the website's history collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from searchscope.operators import history
from searchscope.session import work_dir
from searchscope.sources import read_table

# Clock used for documents that arrive without a creation time.
VALIDATION_NOW = dt.datetime(2024, 11, 4, 0, 0, 0)
# Image host prefix the history page puts before a stored artwork path.
IMAGE_BASE = "https://images.example/t/p/w200"


def validate_searches(spark: SparkSession, root: str) -> DataFrame:
    """Validate every document, writing a clean table and a quarantine with reasons."""
    validated = history.validate_searches(read_table(spark, root, "search_documents"),
                                          VALIDATION_NOW)
    path = work_dir(spark, "validated-searches")
    history.write_validated(validated, path)
    return history.read_validated(spark, path).select(*history.DOCUMENT_COLUMNS, "reject_reason")


VALIDATE_SEARCHES_SQL = """
SELECT _id, userId, id, image, title, searchType,
  COALESCE(createdAt, TIMESTAMP '2024-11-04 00:00:00') AS createdAt, keyword,
  CASE WHEN userId IS NULL OR length(userId) = 0 THEN 'missing_userId'
       WHEN id IS NULL THEN 'missing_id'
       WHEN title IS NULL OR length(title) = 0 THEN 'missing_title'
       WHEN searchType IS NULL OR length(searchType) = 0 THEN 'missing_searchType'
       WHEN searchType NOT IN ('movie', 'tv', 'person') THEN 'bad_searchType'
       WHEN keyword IS NULL OR length(keyword) = 0 THEN 'missing_keyword' END AS reject_reason
FROM search_documents
"""


def known_user_searches(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose user has an account."""
    return history.known_user_searches(read_table(spark, root, "search_documents"),
                                       read_table(spark, root, "accounts"))


KNOWN_USER_SEARCHES_SQL = """
SELECT * FROM search_documents d WHERE EXISTS (SELECT 1 FROM accounts a WHERE a._id = d.userId)
"""


def unknown_user_searches(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose user has no account, the activity the site would refuse."""
    return history.unknown_user_searches(read_table(spark, root, "search_documents"),
                                         read_table(spark, root, "accounts"))


UNKNOWN_USER_SEARCHES_SQL = """
SELECT * FROM search_documents d
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a._id = d.userId)
"""


def history_of_requesting_users(spark: SparkSession, root: str) -> DataFrame:
    """All documents of users who asked for their history."""
    requests = history.history_requests(read_table(spark, root, "api_requests"))
    return history.user_history(read_table(spark, root, "search_documents"), requests)


HISTORY_OF_REQUESTING_USERS_SQL = """
SELECT * FROM search_documents d
WHERE EXISTS (SELECT 1 FROM api_requests r WHERE r.method = 'GET'
              AND r.route = '/api/v1/search/history' AND r.userId = d.userId)
"""


def delete_history(spark: SparkSession, root: str) -> DataFrame:
    """The collection after each delete request removed one matching entry."""
    return history.delete_history(read_table(spark, root, "search_documents"),
                                  read_table(spark, root, "api_requests"))


DELETE_HISTORY_SQL = """
WITH r AS (SELECT userId, item_id, COUNT(*) AS n FROM api_requests
           WHERE method = 'DELETE' AND route = '/api/v1/search/history'
             AND userId IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT d.*, r.n, row_number() OVER (PARTITION BY d.userId, d.id
                  ORDER BY d.createdAt ASC NULLS LAST, d._id ASC) AS rn
           FROM search_documents d LEFT JOIN r ON r.userId = d.userId AND r.item_id = d.id)
SELECT _id, userId, id, image, title, searchType, createdAt, keyword FROM ranked
WHERE n IS NULL OR rn > n
"""


def delete_history_all(spark: SparkSession, root: str) -> DataFrame:
    """The collection with every entry of a requested (user, item) removed."""
    return history.delete_history(read_table(spark, root, "search_documents"),
                                  read_table(spark, root, "api_requests"), all_matches=True)


DELETE_HISTORY_ALL_SQL = """
SELECT * FROM search_documents d
WHERE NOT EXISTS (SELECT 1 FROM api_requests r WHERE r.method = 'DELETE'
                  AND r.route = '/api/v1/search/history'
                  AND r.userId = d.userId AND r.item_id = d.id)
"""


def nest_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per account with its searches embedded, the legacy document shape."""
    return history.nest_history(read_table(spark, root, "accounts"),
                                read_table(spark, root, "search_documents"))


NEST_HISTORY_SQL = """
WITH l AS (SELECT userId, list({'id': id, 'image': image, 'title': title,
                   'searchType': searchType, 'createdAt': createdAt, 'keyword': keyword}
                   ORDER BY createdAt ASC NULLS LAST, _id ASC) AS h
           FROM search_documents WHERE userId IS NOT NULL GROUP BY userId)
SELECT a._id, a.username, a.email, a.image, COALESCE(l.h, []) AS searchHistory
FROM accounts a LEFT JOIN l ON l.userId = a._id
"""


def flatten_nested_history(spark: SparkSession, root: str) -> DataFrame:
    """The nested history expanded back to one row per search."""
    return history.flatten_history(nest_history(spark, root))


FLATTEN_NESTED_HISTORY_SQL = """
SELECT d.userId, d.id, d.image, d.title, d.searchType, d.createdAt, d.keyword
FROM search_documents d WHERE EXISTS (SELECT 1 FROM accounts a WHERE a._id = d.userId)
"""


def history_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable date, type label and full image address of every document."""
    return history.history_report(read_table(spark, root, "search_documents"), IMAGE_BASE)


HISTORY_REPORT_SQL = f"""
SELECT _id, title, strftime(createdAt, '%b %-d, %Y') AS date_text,
       upper(substr(searchType, 1, 1)) || substr(searchType, 2) AS type_label,
       '{IMAGE_BASE}' || image AS image_url
FROM search_documents
"""
