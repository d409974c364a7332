"""Quality and independence of the learned queries."""

import datetime as dt
import random

from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from searchscope.functions.time import wall_clock
from searchscope.operators import recommend, retention
from searchscope.plans.models import AS_OF
from searchscope.schemas import SEARCH_DOCUMENT, SEARCH_LOG, USER_MAP
from searchscope.sources import read_table


def test_quiet_users_are_told_from_others(spark, data_dir):
    tables = [read_table(spark, f"{data_dir}/sf0.1", name) for name in ("search_log", "user_map")]
    quality = retention.quiet_quality(*tables, AS_OF).first()
    assert quality.quiet_users >= 100 and quality.chance > 0.85


def test_scores_do_not_depend_on_later_searches(spark, sf0001):
    log, users = (read_table(spark, sf0001, name) for name in ("search_log", "user_map"))
    before = log.where(F.col("createdat") < wall_clock(AS_OF))
    scores = [{r.userid: round(r.quiet_score, 9) for r in retention.predict_quiet_users(
        rows, users.unionByName(users), AS_OF).collect()} for rows in (log, before)]
    assert scores[0] == scores[1]
    assert scores[0].keys() == {r.userid for r in before.select("userid").distinct().collect()}


def test_users_are_scored_after_the_session_observed_metrics(spark):
    """Made-up users: half of them stopped searching two weeks before the day."""
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    times = [(f"u{user}", AS_OF - dt.timedelta(days=day, hours=1)) for user in range(20)
             for day in range(15 * (user % 2), 40, 2)]
    log = spark.createDataFrame([(u, t, t, "k", "tv") for u, t in times], SEARCH_LOG)
    users = spark.createDataFrame([], USER_MAP)
    scores = {r.userid: r.quiet_score
              for r in retention.predict_quiet_users(log, users, AS_OF).collect()}
    assert len(scores) == 20 and scores["u1"] > 0.5 > scores["u0"]
    back = [("u0", AS_OF, AS_OF, "k", "tv")]
    quality = retention.quiet_quality(log.union(spark.createDataFrame(back, SEARCH_LOG)), users,
                                      AS_OF).first()
    assert (quality.users, quality.quiet_users) == (20, 19) and quality.chance > 0.5


def test_a_week_starts_and_ends_on_time(spark):
    def log(*times):
        return spark.createDataFrame([("u", t, t, "k", "tv") for t in times], SEARCH_LOG)

    users, tick = spark.createDataFrame([], USER_MAP), dt.timedelta(microseconds=1)
    week = dt.timedelta(days=7)
    for later, quiet in ((AS_OF, 0), (AS_OF + week - tick, 0), (AS_OF + week, 1)):
        rows = retention.user_weeks(log(AS_OF - tick, later), users, AS_OF, range(1)).collect()
        assert [(r.quiet, r.days_3) for r in rows] == [(quiet, 1.0)]
    assert retention.user_weeks(log(AS_OF), users, AS_OF, range(1)).count() == 0
    assert retention.predict_quiet_users(log(AS_OF - tick), users, AS_OF).count() == 1


def test_recommendations_beat_a_list_of_popular_titles(spark):
    """Made-up users of three tastes, each with titles of its own and some that all search."""
    pick, rows = random.Random(8), []
    for user in range(300):
        own = pick.sample(range(100 * (user % 3), 100 * (user % 3) + 40), 12)
        rows += [(str(len(rows) + i), f"u{user}", item, "", f"t{item}", "tv", None, "k")
                 for i, item in enumerate(own + pick.sample(range(900, 920), 4))]
    documents = spark.createDataFrame(rows + [("x", None, 1, "", "t", "tv", None, "k"),
                                              ("y", "u1", None, "", "t", "tv", None, "k")],
                                      SEARCH_DOCUMENT)
    held_out = documents.where((F.xxhash64("_id") % 5 == 0) & F.col("userId").isNotNull()
                               & F.col("id").isNotNull())
    learned = documents.join(held_out.select("_id"), "_id", "left_anti")
    found = recommend.recommend_titles(learned, 10).cache()
    assert found.count() == 3000
    searched = learned.select("userId", "searchType", "id")
    assert found.join(searched, ["userId", "searchType", "id"], "left_semi").count() == 0
    best_first = Window.partitionBy("userId").orderBy(F.desc("count"), "id")
    popular = (learned.groupBy("searchType", "id").count()
               .crossJoin(held_out.select("userId").distinct())
               .join(searched, ["userId", "searchType", "id"], "left_anti")
               .withColumn("rank", F.row_number().over(best_first)).where("rank <= 10"))
    assert recommend.hit_rate(found, held_out) > 1.2 * recommend.hit_rate(popular, held_out)


def test_no_documents_give_no_recommendations(spark):
    assert recommend.recommend_titles(spark.createDataFrame([], SEARCH_DOCUMENT)).count() == 0
