"""Account rules over tables of signups and accounts.

Passwords are only ever inspected for their length; no output column
carries them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchscope.functions.text import code_points, is_blank, is_email
from searchscope.session import checkpoint_root

MIN_PASSWORD_CHARS = 6


def signup_reject_reason() -> Column:
    """First failing rule: a missing field, a malformed email, a short password."""
    return (F.when(is_blank(F.col("email")) | is_blank(F.col("password"))
                   | is_blank(F.col("username")), "missing_field")
            .when(~is_email(F.col("email")), "invalid_email")
            .when(code_points(F.col("password")) < MIN_PASSWORD_CHARS, "short_password"))


def validate_signups(signups: DataFrame) -> DataFrame:
    """Each signup with its first failing reason, or null; the password is dropped."""
    return signups.select("request_id", "email", "username",
                          signup_reject_reason().alias("reject_reason"))


def _valid(signups: DataFrame) -> DataFrame:
    return (signups.where(signup_reject_reason().isNull())
            .select("request_id", "requested_at", "email", "username",
                    F.struct("requested_at", "request_id").alias("_order")))


def _mark_taken(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag signups whose email or username an existing account already holds."""
    emails = accounts.select(F.col("email").alias("_e")).distinct().withColumn("_et", F.lit(True))
    names = (accounts.select(F.col("username").alias("_n")).distinct()
             .withColumn("_nt", F.lit(True)))
    return (valid.join(emails, F.col("email") == F.col("_e"), "left")
            .join(names, F.col("username") == F.col("_n"), "left")
            .withColumn("_taken", F.when(F.col("_et").isNotNull(), "email_taken")
                        .when(F.col("_nt").isNotNull(), "username_taken"))
            .drop("_e", "_et", "_n", "_nt"))


def admit_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Batch admission: the earliest signup per free email, then per free username.

    Earliest is by ``requested_at`` then ``request_id``, found with a grouped
    minimum (partially aggregated, so a spammed email is not one hot task).
    """
    flagged = _mark_taken(_valid(signups), accounts)
    free = flagged.where(F.col("_taken").isNull())
    first_per_email = free.groupBy(F.col("email").alias("_e")).agg(F.min("_order").alias("_fe"))
    stage1 = (free.join(first_per_email, F.col("email") == F.col("_e"))
              .withColumn("_email_first", F.col("_order") == F.col("_fe")))
    continuing = stage1.where(F.col("_email_first"))
    first_per_name = (continuing.groupBy(F.col("username").alias("_n"))
                      .agg(F.min("_order").alias("_fn")))
    decided = (stage1.join(first_per_name, F.col("username") == F.col("_n"), "left")
               .select("request_id", "email", "username",
                       F.when(~F.col("_email_first"), "email_taken")
                       .when(F.col("_order") == F.col("_fn"), "admitted")
                       .otherwise("username_taken").alias("decision")))
    return decided.unionByName(
        flagged.where(F.col("_taken").isNotNull())
        .select("request_id", "email", "username", F.col("_taken").alias("decision")))


def admit_signups_serial(signups: DataFrame, accounts: DataFrame,
                         checkpoint_every: int = 2) -> DataFrame:
    """Admission exactly as one-at-a-time processing decides it, computed in rounds.

    A signup is admitted in a round when it is the earliest remaining signup
    for both its email and its username: nothing before it can still take
    either, so serial processing admits it too.  Remaining signups sharing an
    email or username with a newly admitted one are then rejected, and the
    rounds repeat until none remain.  Each round is two grouped minima and
    two anti-joins; the number of rounds follows the longest chain of
    conflicts, not the data size.  Lineage is cut with reliable checkpoints.

    A rejected signup's reason is decided against the admitted set:
    ``email_taken`` when an account or an earlier admitted signup holds its
    email, otherwise ``username_taken``.
    """
    checkpoint_root(signups.sparkSession)
    flagged = _mark_taken(_valid(signups), accounts)
    live = flagged.where(F.col("_taken").isNull()).select(
        "request_id", "email", "username", "_order")
    admitted = None
    rounds = 0
    while True:
        live = live.checkpoint() if rounds % checkpoint_every == 0 else live
        if live.isEmpty():
            break
        min_email = live.groupBy(F.col("email").alias("_e")).agg(F.min("_order").alias("_me"))
        min_name = live.groupBy(F.col("username").alias("_n")).agg(F.min("_order").alias("_mn"))
        winners = (live.join(min_email, F.col("email") == F.col("_e"))
                   .join(min_name, F.col("username") == F.col("_n"))
                   .where((F.col("_order") == F.col("_me")) & (F.col("_order") == F.col("_mn")))
                   .select("request_id", "email", "username", "_order")).checkpoint()
        admitted = winners if admitted is None else admitted.unionByName(winners)
        live = (live.join(winners.select(F.col("email").alias("_we")),
                          F.col("email") == F.col("_we"), "left_anti")
                .join(winners.select(F.col("username").alias("_wn")),
                      F.col("username") == F.col("_wn"), "left_anti"))
        rounds += 1
    valid = flagged.select("request_id", "email", "username", "_order", "_taken")
    if admitted is None:
        return valid.select("request_id", "email", "username", F.col("_taken").alias("decision"))
    adm = admitted.select(F.col("request_id").alias("_aid"), F.col("email").alias("_ae"),
                          F.col("username").alias("_an"), F.col("_order").alias("_ao"))
    by_email = adm.select("_ae", F.col("_ao").alias("_aoe"))
    by_name = adm.select("_an", F.col("_ao").alias("_aon"))
    return (valid.join(adm.select("_aid"), F.col("request_id") == F.col("_aid"), "left")
            .join(by_email, F.col("email") == F.col("_ae"), "left")
            .join(by_name, F.col("username") == F.col("_an"), "left")
            .select("request_id", "email", "username",
                    F.when(F.col("_taken") == "email_taken", F.col("_taken"))
                    .when(F.col("_aid").isNotNull(), "admitted")
                    .when(F.col("_aoe") < F.col("_order"), "email_taken")
                    .otherwise("username_taken").alias("decision")))


def new_accounts(decisions: DataFrame) -> DataFrame:
    """Account rows for admitted signups: a stable id and the public fields only."""
    return (decisions.where(F.col("decision") == "admitted")
            .select(F.substring(F.sha2(F.concat(F.lit("signup:"),
                                                F.col("request_id").cast("string")), 256),
                                1, 24).alias("_id"),
                    "username", "email", F.lit("").alias("image")))


def append_accounts(decisions: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append admitted users to the accounts table; passwords are never written."""
    new_accounts(decisions).write.mode("append").format(fmt).save(path)


def request_users(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each request's signed-in user resolved to the account's public fields."""
    users = accounts.select(F.col("_id").alias("userId"), "username", "email", "image")
    return (requests.where(F.col("userId").isNotNull()).select("request_id", "userId")
            .join(users, "userId", "inner")
            .select("request_id", "userId", "username", "email", "image"))


def lookup_users(accounts: DataFrame, keys: DataFrame, by: str = "_id") -> DataFrame:
    """Accounts whose ``by`` field (``_id``, ``email`` or ``username``) is in ``keys``.

    ``keys`` has one column holding the wanted values; the password never
    appears, since the accounts table does not carry it.
    """
    if by not in ("_id", "email", "username"):
        raise ValueError(f"cannot look users up by {by!r}")
    wanted = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
    return (accounts.join(wanted, F.col(by) == F.col("_key"), "left_semi")
            .select("_id", "username", "email", "image"))


def account_rows(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """New accounts with an avatar and an id that no account has, for admitted signups.

    The id is a digest of the request and its email, which no other admitted signup has; where an
    account has that id already, the next digest counts."""
    request = F.concat_ws(":", F.col("request_id").cast("string"), "email")
    waiting = decisions.where(F.col("decision") == "admitted")
    taken, tries, done = accounts.select("_id"), 0, None
    while True:
        digest = F.sha2(F.concat(F.lit(f"signup:{tries}:"), request), 256)
        named = waiting.withColumn("_id", F.substring(digest, 1, 24))
        # Two requests with the same digest both try the next one.
        single = named.groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
        free = single.join(taken, "_id", "left_anti").select("_id")
        settled = named.join(free, "_id", "left_semi")
        done = settled if done is None else done.unionByName(settled)
        waiting = named.join(free, "_id", "left_anti").drop("_id")
        if waiting.isEmpty():
            break
        taken, tries = taken.unionByName(settled.select("_id")), tries + 1
    avatar = F.pmod(F.xxhash64("request_id"), F.lit(3)) + 1
    return done.select("_id", "username", "email", F.concat(
        F.lit("/avatar"), avatar.cast("string"), F.lit(".png")).alias("image"), "request_id")
