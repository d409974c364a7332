"""Account queries: request users, signup validation and admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.jobs import accounts as accounts_job
from searchscope.operators import accounts
from searchscope.session import work_dir
from searchscope.sources import read_table


def request_user_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The signed-in account's public fields for each API request."""
    return accounts.request_users(read_table(spark, root, "api_requests"),
                                  read_table(spark, root, "accounts"))


REQUEST_USER_LOOKUP_SQL = """
SELECT r.request_id, r.userId, a.username, a.email, a.image
FROM api_requests r JOIN accounts a ON a._id = r.userId
"""


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    """Each signup request with its first failing rule."""
    return accounts.validate_signups(read_table(spark, root, "signups"))


_EMAIL_RE = r"[^@\s\p{Z}\x{85}\x{0B}]+@[^@\s\p{Z}\x{85}\x{0B}]+\.[^@\s\p{Z}\x{85}\x{0B}]+"

_SIGNUP_REASON_SQL = f"""
CASE WHEN email IS NULL OR length(email) = 0 OR password IS NULL OR length(password) = 0
          OR username IS NULL OR length(username) = 0 THEN 'missing_field'
     WHEN NOT regexp_full_match(email, '{_EMAIL_RE}') THEN 'invalid_email'
     WHEN length(password) < 6 THEN 'short_password' END
"""

VALIDATE_SIGNUPS_SQL = f"""
SELECT request_id, email, username, {_SIGNUP_REASON_SQL} AS reject_reason FROM signups
"""


def admit_signups(spark: SparkSession, root: str) -> DataFrame:
    """Admission decided per batch, earliest request first within the batch.

    Admitted users are appended to an accounts table, without their passwords."""
    base = work_dir(spark, "signups")
    decisions = accounts.admit_signups(read_table(spark, root, "signups"),
                                       read_table(spark, root, "accounts"))
    decisions.write.parquet(f"{base}/decisions")
    decided = spark.read.schema(decisions.schema).parquet(f"{base}/decisions")
    accounts.append_accounts(decided, f"{base}/accounts")
    return decided


ADMIT_SIGNUPS_SQL = f"""
WITH v AS (SELECT * FROM signups WHERE ({_SIGNUP_REASON_SQL}) IS NULL),
f AS (SELECT v.*, CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.email = v.email)
                       THEN 'email_taken'
                       WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.username = v.username)
                       THEN 'username_taken' END AS taken FROM v),
e AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY requested_at, request_id) AS re
      FROM f WHERE taken IS NULL),
u AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) AS ru
      FROM e WHERE re = 1)
SELECT request_id, email, username, taken AS decision FROM f WHERE taken IS NOT NULL
UNION ALL SELECT request_id, email, username, 'email_taken' FROM e WHERE re > 1
UNION ALL SELECT request_id, email, username,
                 CASE WHEN ru = 1 THEN 'admitted' ELSE 'username_taken' END FROM u
"""


def admit_signups_serial(spark: SparkSession, root: str) -> DataFrame:
    """Admission exactly as one-at-a-time processing decides it."""
    return accounts.admit_signups_serial(read_table(spark, root, "signups"),
                                         read_table(spark, root, "accounts"))


def register_signups(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table after every admitted signup has its account."""
    base = work_dir(spark, "accounts")
    (read_table(spark, root, "accounts").withColumn("request_id", F.lit(None).cast("long"))
     .write.parquet(f"{base}/accounts"))
    accounts_job.register_signups(spark, read_table(spark, root, "signups"), f"{base}/accounts",
                                  f"{base}/new")
    return accounts_job.read_accounts(spark, f"{base}/accounts")
