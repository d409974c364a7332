"""Declared schemas of every dataset; nothing on the main path is inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, L, I = StringType(), TimestampNTZType(), LongType(), IntegerType()

SEARCH_LOG = _struct(("userid", S), ("createdat", TS), ("cassandra_timestamp", TS),
                     ("keyword", S), ("searchtype", S))

CATEGORY_MAP = _struct(("Most_Search", S), ("category", S))

USER_MAP = _struct(("userid", S), ("user_name", S), ("age", I), ("gender", S),
                   ("location", S), ("subscription_type", S), ("registration_date", S))

REGION_MAP = _struct(("location", S), ("Region", S), ("Time_Zone", S))

# The three maps with one version per month.
CATEGORY_MAP_MONTHLY, USER_MAP_MONTHLY, REGION_MAP_MONTHLY = (
    StructType([StructField("map_month", S, True), *schema.fields])
    for schema in (CATEGORY_MAP, USER_MAP, REGION_MAP))

SEARCH_DOCUMENT = _struct(("_id", S), ("userId", S), ("id", L), ("image", S), ("title", S),
                          ("searchType", S), ("createdAt", TS), ("keyword", S))

CHANGE_FEED = _struct(("seq", L), ("cluster_time", TS), ("operationType", S),
                      ("documentKey", S), ("fullDocument", SEARCH_DOCUMENT))

TOPIC_MESSAGES = _struct(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
                         ("key", BinaryType()), ("value", BinaryType()))

ACCOUNTS = _struct(("_id", S), ("username", S), ("email", S), ("image", S))

SIGNUPS = _struct(("request_id", L), ("requested_at", TS), ("email", S), ("password", S),
                  ("username", S))

API_REQUESTS = _struct(("request_id", L), ("requested_at", TS), ("userId", S), ("method", S),
                       ("route", S), ("query", S), ("item_id", L))

CATALOG_RESULTS = _struct(("snapshot_id", L), ("list_name", S), ("searchType", S),
                          ("keyword", S), ("position", I), ("id", L), ("title", S),
                          ("name", S), ("poster_path", S), ("profile_path", S),
                          ("release_date", S), ("first_air_date", S), ("adult", BooleanType()),
                          ("overview", S), ("fetched_at", TS))

ETL_CHECKPOINTS = _struct(("id", L), ("last_etl_time", TS), ("num_records_processed", L))

# Outputs with a fixed shape.
PROFILE = _struct(("location", S), ("userid", S), ("Most_Search", S), ("Number_Active_Date", L),
                  ("Activeness", S), ("month", I), ("is_weekend", BooleanType()),
                  ("time_period", S), ("TotalSearch", L), ("Rank", I), ("category", S),
                  ("user_name", S), ("age", I), ("gender", S), ("subscription_type", S),
                  ("registration_date", DateType()), ("Region", S), ("Time_Zone", S))

PROFILE_BY_KEYWORD = StructType([f for f in PROFILE.fields
                                 if f.name not in ("is_weekend", "time_period")])

EXPORT_ROW = _struct(("userid", S), ("createdat", S), ("cassandra_timestamp", S),
                     ("keyword", S), ("searchtype", S))

HISTORY_ENTRY = _struct(("id", L), ("image", S), ("title", S), ("searchType", S),
                        ("createdAt", TS), ("keyword", S))

NESTED_USER = _struct(("_id", S), ("username", S), ("email", S), ("image", S),
                      ("searchHistory", ArrayType(HISTORY_ENTRY, True)))

TABLES: dict[str, StructType] = {
    "search_log": SEARCH_LOG,
    "category_map": CATEGORY_MAP,
    "user_map": USER_MAP,
    "region_map": REGION_MAP,
    "category_map_monthly": CATEGORY_MAP_MONTHLY,
    "user_map_monthly": USER_MAP_MONTHLY,
    "region_map_monthly": REGION_MAP_MONTHLY,
    "search_documents": SEARCH_DOCUMENT,
    "change_feed": CHANGE_FEED,
    "topic_messages": TOPIC_MESSAGES,
    "accounts": ACCOUNTS,
    "signups": SIGNUPS,
    "api_requests": API_REQUESTS,
    "catalog_results": CATALOG_RESULTS,
    "etl_checkpoints": ETL_CHECKPOINTS,
}
