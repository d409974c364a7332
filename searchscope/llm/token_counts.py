"""Token counts of whole texts through a cache of digests.

A text's count depends only on its content and the tokenizer, so counts are stored under the
digest of both.  The operator joins the digests of all texts to the stored counts, encodes each
distinct text that has none once, and adds the new counts to the cache, a Parquet table that later
runs use again.  Each run writes a folder of its own there, so that runs at the same time don't
disturb each other.

For tokenizers that drop white space the content is normalised first: any run of ASCII white
space counts as one space.  White space then also parts the text into pieces whose counts
add up, and each worker remembers the pieces it has counted.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchscope.llm.tables import saved

CACHE = "tokenizer string, digest string, n_tokens long"
#: Pieces remembered with their counts in each Python worker; when full, it starts anew.
PIECES_KEPT = 1_000_000
#: Longer pieces, such as paragraphs without spaces, are counted anew each time.
LONGEST_KEPT = 32


class Counter:
    """Counts the tokens of texts as the tokenizers library gives them."""

    def __init__(self, file: str, drops_space: bool):
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space, self.pieces = drops_space, {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.drops_space:
            return self._encode(texts)
        totals = []
        for text in texts:
            pieces = text.split(" ")
            new = list({p for p in pieces if p not in self.pieces})
            if len(self.pieces) + len(new) > PIECES_KEPT:
                self.pieces, new = {}, list(set(pieces))
            self.pieces.update(zip(new, self._encode(new)))
            totals.append(sum(map(self.pieces.__getitem__, pieces)))
            for piece in new:
                if len(piece) > LONGEST_KEPT:
                    del self.pieces[piece]
        return totals


def read_cache(docs: DataFrame, path: str) -> DataFrame:
    """The stored counts; an empty table if there are none yet."""
    try:
        return docs.sparkSession.read.schema(CACHE).parquet(path, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return docs.sparkSession.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 drops_space: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens of its whole text.

    A null text counts as empty.  Repeated rows, and rows that share a doc_id, each get their
    own count.  Other columns are not used; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as opened:
        file = opened.read()
    version = hashlib.sha256(file.encode()).hexdigest()[:16]
    content = F.coalesce("text", F.lit(""))
    if drops_space:
        content = F.regexp_replace(content, "[\\x20\\x09-\\x0D]+", " ")
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                        .alias("n_bytes"), content.alias("content")
                        ).withColumn("digest", F.sha2("content", 256))
    keys = saved(texts.select("doc_id", "n_bytes", "digest"), "digests")
    stored = read_cache(docs, cache_path).where(F.col("tokenizer") == version)
    # One document stands for each distinct text, so that copies of a text don't meet.
    new = saved(keys.groupBy("digest").agg(F.coalesce(F.min("doc_id"), F.lit(-1)).alias("_id"))
                .join(stored, "digest", "left_anti"), "misses")
    tables = spark.sparkContext.broadcast({"file": file})

    @F.pandas_udf("long")
    def counted(batch: pd.Series) -> pd.Series:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark shares out the cores
        kept = tables.value
        if "counter" not in kept:
            kept["counter"] = Counter(kept["file"], drops_space)
        return pd.Series(kept["counter"].count(list(batch)), dtype="int64")

    missed = texts.withColumn("_id", F.coalesce("doc_id", F.lit(-1))).join(
        new.hint("shuffle_hash"), ["_id", "digest"], "left_semi")
    if not new.isEmpty():
        (missed.select(F.lit(version).alias("tokenizer"), "digest",
                       counted("content").alias("n_tokens"))
         .dropDuplicates(["digest"]).write.parquet(f"{cache_path}/run=r{uuid.uuid4().hex}"))
    counts = (read_cache(docs, cache_path).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
