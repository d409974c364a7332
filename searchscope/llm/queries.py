"""Each operator applied to the tables of a folder with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.llm import (alignment, bpe, collocations, language, licenses, mixing,
                             personal_data, simhash, token_counts, url_filter, vector_duplicates,
                             vector_search)
from searchscope.session import lasting_dir
from searchscope.sources.tables import table_path

#: Tokens that fit a training context.
CONTEXT_TOKENS = 2048
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))
#: License phrases counted by themselves; the scan knows more.
COUNTED_LICENSES = ("gnu general public license", "apache license", "cc by", "mit license")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """A third of the documents, by id, from which the language model learns nothing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_is_held_out()))
    return language.identify(docs.drop("lang").withColumn("held_out", _is_held_out()), model
                             ).drop("text")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data spans of every document."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    kinds = F.transform("base_spans", lambda span: span["kind"])
    counts = [F.size(F.filter(kinds, lambda kind: kind == i)).cast("long").alias(f"n_{name}")
              for i, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base_spans")),
                                                  256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest(_read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, as links and groups."""
    return vector_duplicates.near_duplicates(_read(spark, root, "embeddings"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = bpe.load(spark, tokenizer_path("byte_bpe_50k.json"))
    docs = _read(spark, root, "documents").select("doc_id", "text")
    done = bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer)
    return done.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded_text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of the sources to target weights takes."""
    docs = _read(spark, root, "documents").select("doc_id", "source", mixing.word_count("text")
                                                  .alias("size"))
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                        (F.col("copies") * F.col("size")).alias("taken"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and whether it exceeds a training context."""
    counts = token_counts.count_tokens(
        _read(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"),
        lasting_dir(spark, "token-count-cache"), drops_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page."""
    return url_filter.judge_urls(_read(spark, root, "pages"), URL_RULES)


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_read(spark, root, "documents"), top=2000, least=100)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names, and where it names the four commonest."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = licenses.scan(docs, licenses.rarity(docs))
    counted = F.filter("licenses", lambda m: m["phrase"].isin(*COUNTED_LICENSES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").cast("long").alias("first_word"),
        F.array_max("counted.word").cast("long").alias("last_word"),
        labels(F.col("counted")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document."""
    tokenizers = alignment.load(spark, tokenizer_path("byte_bpe_50k.json"),
                                tokenizer_path("piece_bpe_32k.model"))
    done = alignment.align(_read(spark, root, "documents"), tokenizers)
    return done.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(
        F.sha2("groups", 256))).drop("groups")
