"""Exact quantiles of tables with any number of distinct values.

Spark's ``percentile`` gathers all distinct values of a group in one task. Here
the values are sorted into ranges instead. The sizes of the ranges tell which of
them hold the middle ranks, and only those are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.session import run_folder


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, weight: str,
                    fractions: Sequence[float]) -> DataFrame:
    """Quantiles of each group of a value-frequency table, as an array.

    ``counts`` says how often (``weight``) each group (``keys``, nulls included)
    holds a ``value``. Returns the keys, n (how many values) and quantiles (one
    for each fraction, interpolated between the two nearest ranks). Null values
    and weights of zero don't count; a group without others has no row.
    """
    folder = run_folder(counts.sparkSession, "ranks")
    x, w = F.col(value).cast("double").alias("x"), F.col(weight).cast("long").alias("w")
    # Nulls within a struct are equal to each other, so one join condition does for all keys.
    ranged = counts.select(F.struct(*keys).alias("key"), x, w).where("x IS NOT NULL AND w > 0").repartitionByRange("key", "x")
    ranged.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    values = counts.sparkSession.read.parquet(folder)

    whole = Window.partitionBy("key")
    parts = values.groupBy("key", "part").agg(F.sum("w").alias("held"))
    parts = parts.withColumn("upto", F.sum("held").over(whole.orderBy("part"))).withColumn("n", F.sum("held").over(whole))
    places = [F.lit(float(f)) * (F.col("n") - 1) for f in fractions]
    ranks = F.array(*[F.struct(F.lit(i).alias("i"), end(p).cast("long").alias("rank"))
                      for i, p in enumerate(places) for end in (F.floor, F.ceil)])
    wanted = (parts.select("key", "part", (F.col("upto") - F.col("held")).alias("before"), "upto", "n", F.explode(ranks).alias("r"))
              .where("r.rank >= before AND r.rank < upto").select("key", "part", "before", "n", "r.*"))

    middle = values.join(wanted.select("key", "part").distinct(), ["key", "part"], "left_semi")
    last = F.sum("w").over(Window.partitionBy("key", "part").orderBy("x"))
    found = (middle.withColumn("last", last).join(wanted, ["key", "part"])
             .where("rank - before >= last - w AND rank - before < last"))
    ends = found.groupBy("key").agg(F.first("n").alias("n"), *[
        end(F.when(F.col("i") == i, F.col("x"))).alias(f"{name}{i}")
        for i in range(len(fractions)) for name, end in (("low", F.min), ("high", F.max))])

    def between(i: int) -> F.Column:
        low, high, share = F.col(f"low{i}"), F.col(f"high{i}"), places[i] - F.floor(places[i])
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return ends.select("key.*", "n", F.array(*[between(i) for i in range(len(fractions))]).alias("quantiles"))


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median of a column, or nothing where it has no value."""
    counts = df.groupBy(F.lit(0).alias("all"), F.col(column).alias("x")).agg(F.count(F.lit(1)).alias("weight"))
    row = exact_quantiles(counts, ["all"], "x", "weight", [0.5]).first()
    return row["quantiles"][0] if row else None
