"""Categories for keywords the category map does not cover.

Two signals, both computed with joins and aggregations:

* **Typed variant.**  A keyword whose lower-cased, trimmed form equals the
  normalised key of mapped keywords that all share one category takes that
  category.
* **Naive Bayes over words and search behaviour.**  A keyword's features are
  the words of its normalised text and the mix of search types it was
  searched under (person searches point to people, titles to genres).
  Category priors and per-category feature likelihoods (Laplace-smoothed)
  are learned from mapped keywords; a keyword's score for a category is the
  prior plus its weighted feature log-likelihoods, and the best category
  wins.  Model tables have one row per (feature, category), so they are
  bounded by the vocabulary.

The model is checked on held-out mapped keywords: a deterministic hash of
the keyword picks which ones are hidden, the model is trained without
them, and its accuracy on them is compared with always guessing the most
common category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions.text import normalise_keyword
from searchscope.operators.dimensions import bounded_broadcast

# Weight of the search-type mix relative to one word of the keyword.
SEARCH_TYPE_WEIGHT = 3.0


def _labels(categories: DataFrame) -> DataFrame:
    """Mapped keywords with exactly one category."""
    pairs = (categories.where(F.col("Most_Search").isNotNull() & F.col("category").isNotNull())
             .select(F.col("Most_Search").alias("keyword"), "category").distinct())
    return (pairs.groupBy("keyword").agg(F.min("category").alias("category"),
                                         F.count(F.lit(1)).alias("_m"))
            .where(F.col("_m") == 1).drop("_m"))


def keyword_types(log: DataFrame) -> DataFrame:
    """``keyword, t, n``: searches per keyword and search type, the one pass over the log.

    Everything the model needs from the log derives from this table, which
    the keyword vocabulary bounds (at most a few rows per keyword).
    """
    return (log.where(F.col("keyword").isNotNull())
            .groupBy("keyword", F.coalesce("searchtype", F.lit("")).alias("t"))
            .agg(F.count(F.lit(1)).alias("n")))


def keyword_features(types: DataFrame) -> DataFrame:
    """``keyword, feature, weight``: its words and its search-type shares."""
    words = (types.select("keyword").distinct()
             .select("keyword", F.explode(F.split(normalise_keyword(F.col("keyword")), r"\s+"))
                     .alias("w"))
             .where(F.length("w") > 0)
             .groupBy("keyword", F.concat(F.lit("w:"), F.col("w")).alias("feature"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("keyword"))
    type_feats = types.select("keyword", F.concat(F.lit("t:"), F.col("t")).alias("feature"),
                              (share * SEARCH_TYPE_WEIGHT).alias("weight"))
    return words.unionByName(type_feats)


def train(features: DataFrame, labels: DataFrame) -> tuple[list, DataFrame]:
    """The model: per category its log prior and smoothing denominator, and per
    seen (feature, category) the log of its smoothed count.

    With Laplace smoothing ``log P(f|c) = log(n_fc + 1) - log(T_c + V)``, so a
    keyword's log likelihood is the sum of ``w_f * log(n_fc + 1)`` over its
    seen features minus ``W * log(T_c + V)`` for its total feature weight
    ``W``; unseen (feature, category) pairs need no rows.  The category list
    is small (one entry per category) and is returned to the driver.
    """
    labelled = features.join(bounded_broadcast(labels), "keyword")
    counts = labelled.groupBy("feature", "category").agg(F.sum("weight").alias("c"))
    vocab = features.select(F.count_distinct("feature")).scalar()
    per_cat = (labels.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
               .join(counts.groupBy("category").agg(F.sum("c").alias("total")), "category",
                     "left"))
    cats = (per_cat.select(
        "category",
        F.log(F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))).alias("log_prior"),
        F.log(F.coalesce(F.col("total"), F.lit(0.0)) + vocab).alias("log_denominator"))
        .collect())
    seen = counts.select("feature", "category", F.log(F.col("c") + 1.0).alias("log_count"))
    return cats, seen


def score(features: DataFrame, targets: DataFrame, cats: list, seen: DataFrame) -> DataFrame:
    """Best category per target keyword with its posterior probability."""
    feats = features.join(targets.select("keyword"), "keyword", "left_semi")
    options = F.array(*[F.struct(F.lit(r["category"]).alias("category"),
                                 F.lit(r["log_prior"]).alias("log_prior"),
                                 F.lit(r["log_denominator"]).alias("log_denominator"))
                        for r in cats])
    base = (feats.groupBy("keyword").agg(F.sum("weight").alias("W"))
            .select("keyword", "W", F.explode(options).alias("o"))
            .select("keyword", "o.category",
                    (F.col("o.log_prior") - F.col("W") * F.col("o.log_denominator"))
                    .alias("base")))
    matched = (feats.join(seen, "feature")
               .groupBy("keyword", "category")
               .agg(F.sum(F.col("weight") * F.col("log_count")).alias("ll")))
    scored = (base.join(matched, ["keyword", "category"], "left")
              .withColumn("s", F.col("base") + F.coalesce(F.col("ll"), F.lit(0.0))))
    w = Window.partitionBy("keyword")
    post = F.exp(F.col("s") - F.max("s").over(w))
    ranked = (scored.withColumn("_p", post / F.sum(post).over(w))
              .withColumn("_r", F.row_number().over(w.orderBy(F.col("s").desc(),
                                                               F.col("category")))))
    return ranked.where(F.col("_r") == 1).select("keyword", "category",
                                                  F.col("_p").alias("confidence"))


def predict_categories(log: DataFrame, categories: DataFrame) -> DataFrame:
    """A predicted category for every searched keyword missing from the map.

    Columns: keyword, category, confidence, method (``typed_variant`` or
    ``naive_bayes``), searches.
    """
    all_keys = (categories.where(F.col("Most_Search").isNotNull())
                .select(F.col("Most_Search").alias("keyword")).distinct())
    labels = _labels(categories)
    types = keyword_types(log)
    searched = types.groupBy("keyword").agg(F.sum("n").alias("searches"))
    unmapped = searched.join(bounded_broadcast(all_keys), "keyword", "left_anti")
    norm_labels = (labels.groupBy(normalise_keyword(F.col("keyword")).alias("_k"))
                   .agg(F.min("category").alias("_c"), F.count_distinct("category").alias("_m"))
                   .where(F.col("_m") == 1).select("_k", "_c"))
    variants = (unmapped.join(bounded_broadcast(norm_labels),
                              normalise_keyword(F.col("keyword")) == F.col("_k"))
                .select("keyword", F.col("_c").alias("category"),
                        F.lit(1.0).alias("confidence"), F.lit("typed_variant").alias("method")))
    rest = unmapped.join(variants.select("keyword"), "keyword", "left_anti")
    features = keyword_features(types)
    cats, seen = train(features, labels)
    learned = score(features, rest, cats, seen).withColumn("method",
                                                                    F.lit("naive_bayes"))
    return (unmapped.join(variants.unionByName(learned), "keyword", "left")
            .select("keyword", "category", "confidence", "method", "searches"))


def held_out_accuracy(log: DataFrame, categories: DataFrame, buckets: int = 5) -> DataFrame:
    """Accuracy of the learned model on mapped keywords hidden from training.

    Single-category mapped keywords are split by ``hash % buckets``; bucket 0
    is hidden.  One row: hidden keywords scored, model accuracy and the
    accuracy of always guessing the most common training category.
    """
    labels = _labels(categories)
    hidden = labels.where(F.pmod(F.xxhash64("keyword"), F.lit(buckets)) == 0)
    training = labels.join(hidden.select("keyword"), "keyword", "left_anti")
    features = keyword_features(keyword_types(log))
    cats, seen = train(features, training)
    scored = (score(features, hidden, cats, seen).withColumnRenamed("category", "predicted")
              .join(hidden, "keyword"))
    major = (training.groupBy("category").count()
             .orderBy(F.col("count").desc(), F.col("category")).limit(1)
             .select("category").scalar())
    return (scored.withColumn("_major", major)
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
                 F.avg((F.col("_major") == F.col("category")).cast("double"))
                 .alias("baseline_accuracy")))


def fill_categories(profile: DataFrame, predictions: DataFrame) -> DataFrame:
    """The profile with null categories filled from predictions of its keyword."""
    pred = predictions.select(F.col("keyword").alias("_kw"), F.col("category").alias("_pc"))
    return (profile.join(pred, F.col("Most_Search") == F.col("_kw"), "left")
            .withColumn("category", F.coalesce(F.col("category"), F.col("_pc")))
            .drop("_kw", "_pc"))
