"""Which users will not search in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchscope.functions.time import wall_clock

WEEK = 7
#: Earlier weeks, with known outcome, that the model learns from.
WEEKS_LEARNED = 3
#: Days before a week over which searches and active days are counted.
WINDOWS = (3, 7, 14, 28)
FEATURES = ["recency", "rate", "premium", "basic", *(f"{kind}_{w}" for w in WINDOWS
                                                     for kind in ("searches", "days"))]


def user_weeks(log: DataFrame, users: DataFrame, as_of: dt.datetime, weeks: range) -> DataFrame:
    """One row per user and week: features from the days before it, and whether it was quiet.

    Week 0 begins at ``as_of``, week 1 a week earlier, and so on.  A user has rows for the weeks
    before which they have searched.  The log is read once and reduced to a row per user and day.
    """
    # Whole days from as_of, negative before it.
    day = F.floor(F.expr("(createdat - as_of) div INTERVAL '0.000001' SECOND") / 86_400_000_000)
    days = (log.withColumn("as_of", wall_clock(as_of))
            .select("userid", day.cast("int").alias("day"))
            .groupBy("userid", "day").agg(F.count(F.lit(1)).alias("n")))
    week = F.explode(F.array(*map(F.lit, weeks))).alias("week")
    age = -F.col("day") - F.col("week") * WEEK  # days before the week's start: 1 or more
    rows = days.select("userid", "n", "day", week).withColumn("age", age).where(
        F.col("age") > -WEEK)
    sums = [F.log1p(F.sum(F.when(F.col("age").between(1, w), F.col("n")).otherwise(0)))
            .alias(f"searches_{w}") for w in WINDOWS]
    active = [F.count_if(F.col("age").between(1, w)).cast("double").alias(f"days_{w}")
              for w in WINDOWS]
    known = F.col("age") >= 1
    found = rows.groupBy("userid", "week").agg(
        *sums, *active, F.min(F.when(known, F.col("age"))).alias("last"),
        F.max(F.when(known, F.col("age"))).alias("first"), F.count_if(known).alias("all_days"),
        (F.count_if(~known) == 0).cast("int").alias("quiet")).where("last is not null")
    plan = users.groupBy("userid").agg(F.min("subscription_type").alias("plan"))
    return (found.join(plan, "userid", "left")
            .withColumns({"recency": F.log(F.col("last").cast("double")),
                          "rate": F.col("all_days") / F.col("first"),
                          "premium": (F.coalesce("plan", F.lit("")) == "Premium").cast("double"),
                          "basic": (F.coalesce("plan", F.lit("")) == "Basic").cast("double")})
            .select("userid", "week", "quiet", *FEATURES))


def learn_quiet(weeks: DataFrame) -> LogisticRegressionModel | None:
    """Learn from finished weeks; None if all of them ended alike, or there are none."""
    outcomes = weeks.agg(F.min("quiet"), F.max("quiet")).first()
    if outcomes[0] == outcomes[1]:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weeks)
    return LogisticRegression(labelCol="quiet", regParam=1e-3, maxIter=50).fit(rows)


def score_users(weeks: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """(userid, quiet_score, quiet): the estimated probability of a quiet week, and its outcome.

    Without a model every user has the same score.  Only the model's weights go to the tasks: a
    fitted model also holds its session, which can't be sent once the session has observed metrics.
    """
    if model is None:
        return weeks.select("userid", F.lit(0.5).alias("quiet_score"), "quiet")
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        margin += F.col(name) * weight
    return weeks.select("userid", (1 / (1 + F.exp(-margin))).alias("quiet_score"), "quiet")


def predict_quiet_users(log: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(userid, quiet_score) of everyone who searched before ``as_of``.

    The model learns from earlier weeks only, and features look only at the days before a week.
    """
    past = log.where(F.col("createdat") < wall_clock(as_of))
    model = learn_quiet(user_weeks(past, users, as_of, range(1, 1 + WEEKS_LEARNED)))
    return score_users(user_weeks(past, users, as_of, range(1)), model).drop("quiet")


def quiet_quality(log: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How well the scores of ``as_of`` foretold the week after it, in one row: users, quiet
    users, and the chance that a quiet user scored higher than another (null if all are alike)."""
    scores = predict_quiet_users(log, users, as_of)
    end = as_of + dt.timedelta(days=WEEK)
    came = log.where((F.col("createdat") >= wall_clock(as_of))
                     & (F.col("createdat") < wall_clock(end))).select("userid").distinct()
    judged = scores.join(came.withColumn("came", F.lit(1)), "userid", "left").select(
        F.col("quiet_score"), F.col("came").isNull().cast("double").alias("quiet"))
    counts = judged.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("quiet") == 1)
                        .alias("quiet_users"))
    users_n, quiet_n = counts.first()
    chance = BinaryClassificationEvaluator(
        rawPredictionCol="quiet_score", labelCol="quiet", numBins=0).evaluate(judged) \
        if 0 < quiet_n < users_n else None
    return log.sparkSession.createDataFrame([(users_n, quiet_n, chance)],
                                            "users long, quiet_users long, chance double")
