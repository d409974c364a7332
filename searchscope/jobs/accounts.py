"""The stored accounts table: everyone who can sign in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from searchscope.operators.accounts import account_rows, admit_signups_serial
from searchscope.schemas import ACCOUNTS

# Accounts with the signup that made them; null for accounts from elsewhere.
STORED_ACCOUNTS = StructType(ACCOUNTS.fields + [StructField("request_id", LongType(), True)])


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_ACCOUNTS).parquet(path)


def register_signups(spark: SparkSession, signups: DataFrame, path: str, work_path: str) -> int:
    """Append an account for each admitted signup to the table at ``path``; returns how many.

    Signups are admitted one by one against the stored accounts, so a second run with the same
    signups finds every name and email taken and adds nothing.  Passwords are not stored.  The new
    rows are first written to ``work_path``, an unused folder: the append then reads settled rows,
    not the table it adds to.
    """
    accounts = read_accounts(spark, path)
    account_rows(admit_signups_serial(signups, accounts), accounts).write.parquet(work_path)
    rows = read_accounts(spark, work_path)
    added = rows.count()
    if added:
        rows.write.mode("append").parquet(path)
    return added
