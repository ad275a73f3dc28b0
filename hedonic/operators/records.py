"""Record hygiene: versions, repeated deliveries, codebook validation, upserts.

All reductions by key aggregate partially on the map side, so a key that holds
a large share of the rows is reduced inside each task before the shuffle instead
of landing whole in one task. Keeping a whole row (``max_by`` over a struct)
makes Spark aggregate sorted rows; the other reductions use hash tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the largest ``version``, columns unchanged.

    Rows equal in key and version must be copies of each other; any of them
    is returned. ``max_by`` partially aggregates map-side, so a key repeated
    many times shrinks to one row per task before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("r"))
    return picked.select(key, *[F.col(f"r.{c}").alias(c) for c in others])


def repeated_keys(df: DataFrame, key: str, version: str, value: str) -> DataFrame:
    """Keys delivered more than once: row and version counts, first/last version,
    and whether the non-null ``value``s differ (or are only partly null)."""
    v = F.col(value)
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(version)).alias("version_count"),
        F.min(version).alias("first_recorded"),
        F.max(version).alias("last_recorded"),
        F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.count(v).alias("_nv"))
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_nv") > 0) & (F.col("_nv") < F.col("row_count")))
    return (agg.where(F.col("row_count") > 1)
            .select(key, "row_count", "version_count", "first_recorded", "last_recorded",
                    F.coalesce(changed, F.lit(False)).alias("price_changed")))


def unknown_levels(df: DataFrame, codebook: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values of the checked columns that the codebook does not list.

    ``codebook`` has (column_name, code). Matching is exact; the suggestion is
    the single code equal to the value after trimming spaces and ignoring
    case, NULL when none or several match. Values are counted per column
    before they meet the codebook, so the join sees one row per distinct value.
    """
    items = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    counts = (df.select(items.alias("s")).select("s.*")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))
    codes = codebook.select("column_name", F.col("code").cast("string").alias("code")).distinct()
    unknown = counts.join(codes.withColumnRenamed("code", "value"),
                          ["column_name", "value"], "left_anti")
    norm = (codes.groupBy("column_name", F.lower(F.trim("code")).alias("norm"))
            .agg(F.count(F.lit(1)).alias("n_codes"), F.min("code").alias("code")))
    return (unknown.withColumn("norm", F.lower(F.trim("value")))
            .join(norm, ["column_name", "norm"], "left")
            .select("column_name", "value", "row_count",
                    F.when(F.col("n_codes") == 1, F.col("code")).alias("suggested_code")))


def repair_levels(df: DataFrame, codebook: DataFrame, columns: Sequence[str], missing: str = "NA") -> DataFrame:
    """``df`` with the values of text ``columns`` spelled as the codebook spells them.

    ``codebook`` has (column_name, code). Codes stay. Other values become the single
    code that equals them after trimming spaces and ignoring case, if there is one.
    Nulls become ``missing`` where that is a code of the column. ``unresolved`` is
    added: the columns, sorted, whose value still is no code. Each column is joined
    with its codes, one row for each spelling, so no sale is lost or repeated.
    """
    spellings = (codebook.select("column_name", F.col("code").cast("string").alias("code")).distinct()
                 .groupBy("column_name", F.lower(F.trim("code")).alias("norm")).agg(F.collect_list("code").alias("codes")))
    out, unresolved = df, []
    for i, c in enumerate(sorted(columns)):
        norm, codes, value = f"_norm{i}", F.col(f"_codes{i}"), F.col(c)
        own = spellings.where(F.col("column_name") == c).select(F.col("norm").alias(norm), F.col("codes").alias(f"_codes{i}"))
        out = out.join(own, F.lower(F.trim(F.coalesce(value, F.lit(missing)))) == F.col(norm), "left")
        repaired = (F.when(value.isNull(), F.when(F.array_contains(codes, missing), missing))
                    .when(F.array_contains(codes, value) | (F.size(codes) != 1), value)
                    .otherwise(F.coalesce(codes[0], value)))
        out = out.withColumn(c, repaired)
        unresolved.append(F.when(value.isNotNull() & ~F.coalesce(F.array_contains(codes, value), F.lit(False)), F.lit(c)))
    return out.select(*df.columns, F.array_compact(F.array(*unresolved)).cast("array<string>").alias("unresolved"))


def hash_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per distinct key with a fold in 0..k-1 from a seeded 64-bit hash.

    The fold depends only on (key, seed, k): it survives repartitioning,
    reordering and adding or removing other rows.
    """
    keys = df.select(key).distinct()
    return keys.select(key, fold_of(F.col(key), k, seed).alias("fold"))


def fold_of(key_col, k: int, seed: int):
    """The seeded hash fold of a key column."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), key_col), F.lit(int(k))).cast("int")


def fold_sizes(sales: DataFrame, plan: DataFrame, key: str, label: str,
               fold: str = "fold") -> DataFrame:
    """Per fold: planned keys, labelled rows, rows left for training, unplanned rows.

    Sale rows are first counted per key, so the join with the plan sees one
    row per key on each side whatever the number of repeats.
    """
    per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("n_all"),
                                     F.count(F.col(label)).alias("n_valid"))
    matched = per_key.join(plan.select(key, fold), key, "left")
    by_fold = matched.groupBy(fold).agg(F.sum("n_valid").alias("valid_rows"),
                                        F.sum("n_all").alias("all_rows"))
    planned = plan.groupBy(fold).agg(F.count(F.lit(1)).alias("distinct_sales"))
    # by_fold has one row per fold plus one for unplanned rows: totals over it
    # are window sums on a table of a handful of rows.
    everything = Window.partitionBy()
    by_fold = by_fold.select(
        fold, "valid_rows",
        F.sum(F.when(F.col(fold).isNotNull(), F.col("valid_rows"))).over(everything).alias("total_valid"),
        F.sum(F.when(F.col(fold).isNull(), F.col("all_rows"))).over(everything).alias("unplanned"))
    totals = by_fold.select(F.max("total_valid").alias("total_valid"),
                            F.max("unplanned").alias("unplanned")).first()
    joined = planned.join(by_fold.where(F.col(fold).isNotNull()), fold, "left")
    valid = F.coalesce(F.col("valid_rows"), F.lit(0))
    return joined.select(
        F.col(fold).cast("int").alias(fold),
        F.col("distinct_sales").cast("long"),
        valid.cast("long").alias("valid_rows"),
        (F.lit(totals["total_valid"] or 0) - valid).cast("long").alias("train_rows"),
        F.lit(totals["unplanned"] or 0).cast("long").alias("unplanned_rows"))


def upsert_latest(table: DataFrame, updates: DataFrame, key: str, version: str,
                  update_order: Sequence[str], update_columns: Sequence[str],
                  flag: str = "from_feed") -> DataFrame:
    """Merge ``updates`` into ``table`` (one row per key) keeping the newest version.

    The winner per key has the largest ``version``; on a tie an update beats
    the table row, and among updates the largest ``update_order`` wins. An
    update winner takes ``update_columns`` (nulls included) and keeps the
    table's other columns for a known key (NULL for a new key); a table
    winner is copied unchanged. Updates are reduced to one row per key before
    the join, so both join sides hold one row per key and a key that receives
    many updates does not skew the join.
    """
    ordering = F.struct(F.col(version), *[F.col(c) for c in update_order])
    upd_cols = [c for c in update_columns if c not in (key, version)]
    best = (updates.groupBy(key)
            .agg(F.max_by(F.struct(F.col(version).alias("v"), *[F.col(c) for c in upd_cols]),
                          ordering).alias("u")))
    # A table written by an earlier merge carries the flag: its own winners
    # keep it, and winners of this merge set it.
    had_flag = flag in table.columns
    t_cols = [c for c in table.columns if c not in (key, flag)]
    t_fields = [*t_cols, flag] if had_flag else t_cols
    joined = table.select(key, F.struct(*t_fields).alias("t")).join(best, key, "full_outer")
    feed_wins = F.col("u").isNotNull() & (F.col("t").isNull() |
                                          (F.col("u.v") >= F.col(f"t.{version}")))
    out = [F.col(key)]
    for c in t_cols:
        if c == version:
            out.append(F.when(feed_wins, F.col("u.v")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in upd_cols:
            out.append(F.when(feed_wins, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    kept = F.coalesce(F.col(f"t.{flag}"), F.lit(False)) if had_flag else F.lit(False)
    out.append(F.when(feed_wins, F.lit(True)).otherwise(kept).alias(flag))
    return joined.select(*out)
