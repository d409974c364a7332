"""Turn raw documents into a tokenised training mix.

Each stage works on all documents that the stage before it kept; its result is written as
Parquet and read again.  All but the last return the columns of the documents table.

    run(spark, "/data/tables")   # reads /data/tables/documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.llm import bpe, language, mixing, personal_data, simhash
from searchscope.llm.queries import tokenizer_path
from searchscope.llm.tables import saved
from searchscope.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no clearly identified language; fill in a missing lang."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, words_per_shingle=3, max_bits=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers by their kind."""
    masked = personal_data.mask(docs, personal_data.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources' words meet their weights; some come repeatedly."""
    return mixing.mix(docs, weights=(5, 2, 1), max_copies=3)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text.

    Null and empty texts have no tokens."""
    tokenizer = bpe.load(spark, tokenizer_path("byte_bpe_50k.json"))
    return bpe.encode_checked(docs, tokenizer).select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long")
        .alias("n_tokens"), "token_ids", "decodes_exactly")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
