"""Per-key row numbering that survives a key holding a large share of the rows.

A plain ``row_number`` over ``Window.partitionBy(key)`` sends all of a key's
rows to one task.  Here keys with more than ``target_rows`` rows are split
into time ranges of about ``target_rows / 2`` rows each; every bucket is
numbered independently and shifted by the row count of the buckets before
it.  The heavy-key and bucket tables are bounded by ``2 * rows / target_rows``
entries, so broadcasting them is safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.operators.dimensions import bounded_broadcast

def micros(ts: str) -> Column:
    """Microseconds since 1970 of a wall-clock timestamp, built from its date and
    clock parts so no session time zone (or daylight-saving jump) is involved."""
    c = F.col(ts)
    seconds = F.expr(f"extract(SECOND FROM `{ts}`)")
    return (F.unix_date(F.to_date(c)).cast("long") * 86_400_000_000
            + F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def number_within(df: DataFrame, keys: list[str], ts: str, tiebreak: list[Column],
                  newest_first: bool = True, target_rows: int = 2_000_000,
                  name: str = "position") -> DataFrame:
    """Number each key's rows 1, 2, ... by ``ts`` (newest or oldest first), then ``tiebreak``.

    Rows with null ``ts`` come last either way.  The result does not depend
    on how the input is partitioned.
    """
    t = micros(ts)
    order = F.col(ts).desc_nulls_last() if newest_first else F.col(ts).asc_nulls_last()
    w_plain = Window.partitionBy(*keys).orderBy(order, *tiebreak)
    heavy_df = (df.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_lo"), F.max(t).alias("_hi"))
                .where(F.col("_n") > target_rows)
                .select(*keys, "_lo", "_hi",
                        (F.ceil(F.col("_n") * 2 / target_rows)).cast("long").alias("_buckets")))
    # At most rows / target_rows keys qualify, so the list is bounded; taking it
    # once keeps the stats pass out of the numbering plan.
    heavy_rows = heavy_df.collect()
    if not heavy_rows:
        return df.withColumn(name, F.row_number().over(w_plain).cast("int"))
    heavy = df.sparkSession.createDataFrame(heavy_rows, heavy_df.schema)
    span = F.col("_hi") - F.col("_lo") + 1
    distance = (F.col("_hi") - t) if newest_first else (t - F.col("_lo"))
    bucket = (F.when(F.col("_buckets").isNull(), F.lit(0))
              .when(F.col(ts).isNull(), F.col("_buckets"))
              .otherwise(F.floor(distance * F.col("_buckets") / span))).cast("long")
    bucketed = (df.join(bounded_broadcast(heavy), keys, "left")
                .withColumn("_bucket", bucket)
                .withColumn("_heavy", F.col("_buckets").isNotNull())
                .drop("_lo", "_hi", "_buckets"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (bucketed.where(F.col("_heavy")).groupBy(*keys, "_bucket")
               .agg(F.count(F.lit(1)).alias("_c"))
               .withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
               .select(*keys, "_bucket", "_offset"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order, *tiebreak)
    return (bucketed.join(bounded_broadcast(offsets), [*keys, "_bucket"], "left")
            .withColumn(name, (F.row_number().over(w) + F.coalesce(F.col("_offset"), F.lit(0)))
                        .cast("int"))
            .drop("_bucket", "_offset", "_heavy"))


def number_newest_first(df: DataFrame, key: str, ts: str, tiebreak: list[Column],
                        target_rows: int = 2_000_000, name: str = "position") -> DataFrame:
    """Number each key's rows 1, 2, ... by ``ts`` descending, then ``tiebreak``."""
    return number_within(df, [key], ts, tiebreak, True, target_rows, name)
