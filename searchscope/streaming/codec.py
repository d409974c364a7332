"""Encoding and decoding of the search topic's JSON messages, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchscope.functions.time import format_timestamp
from searchscope.functions.text import is_blank

# Accepted creation-time text: date, 'T' or one space, time, up to six
# fraction digits, no zone.
CREATED_AT_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def encode_event(df: DataFrame, user: str = "userId", kind: str = "searchType",
                 keyword: str = "keyword", created: str = "createdAt") -> DataFrame:
    """Add the message fields and ``value``: UTF-8 JSON with exactly four keys.

    ``createdAt`` becomes ISO text with six fraction digits; nulls are written
    as JSON null rather than dropped.
    """
    fields = df.withColumns({
        "userId": F.col(user), "searchType": F.col(kind), "keyword": F.col(keyword),
        "createdAt": F.translate(format_timestamp(F.col(created)), " ", "T")})
    value = F.to_json(F.struct("userId", "searchType", "keyword", "createdAt"),
                      {"ignoreNullFields": "false"})
    return fields.withColumn("value", value)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _is_string(sub: Column) -> Column:
    return F.coalesce(F.schema_of_variant(sub) == "STRING", F.lit(False))


def _text(v: Column, name: str) -> Column:
    sub = _field(v, name)
    return F.when(_is_string(sub), F.variant_get(v, f"$.{name}", "string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages and give each its first failing check, or null.

    Checks in order: ``null_value``, ``bad_encoding`` (not UTF-8),
    ``bad_json`` (not a JSON object), ``missing_user`` (userId absent, not a
    string or empty), ``bad_time`` (createdAt absent, not a string, not of
    the accepted form, or not a real date and time).  keyword and searchType
    are kept verbatim when they are strings.
    """
    value = F.col("value")
    utf8 = F.is_valid_utf8(value)
    raw = F.when(value.isNotNull() & utf8, value.cast("string"))
    decoded = messages.withColumn("raw", raw).withColumn("_v", F.try_parse_json(F.col("raw")))
    v = F.col("_v")
    # The parser stops after the first value; wrapped text fails if anything follows it.
    whole = (F.try_parse_json(F.concat(F.lit("["), "raw", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "raw", F.lit("}"))).isNotNull())
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & whole
    user = _text(v, "userId")
    created_text = _text(v, "createdAt")
    created = F.when(created_text.rlike(CREATED_AT_PATTERN),
                     F.regexp_replace(created_text, "T", " ").try_cast("timestamp_ntz"))
    reason = (F.when(value.isNull(), "null_value")
              .when(~utf8, "bad_encoding")
              .when(~is_object, "bad_json")
              .when(is_blank(user), "missing_user")
              .when(created.isNull(), "bad_time"))
    return (decoded.withColumns({
        "reason": reason, "userid": user, "createdat": created,
        "keyword": _text(v, "keyword"), "searchtype": _text(v, "searchType")})
        .drop("_v"))
