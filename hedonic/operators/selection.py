"""Model selection over a cross-validated leaderboard.

A leaderboard has one row per spec (position, spec_name, cv_mae, ...); it is
tiny, so the rules below run as window expressions over the whole table.
"Simpler" means earlier in the listing by default, or fewer coefficients
with ``parsimony_by_size``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 0.01


def _everything() -> Window:
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_best(lb: DataFrame) -> DataFrame:
    """Adds best_position, best_mae and threshold (1 + tolerance) x best MAE."""
    w = _everything()
    best = F.min_by(F.col("position"), F.struct(F.col("cv_mae"), F.col("position"))).over(w)
    return (lb.withColumn("best_position", best)
            .withColumn("best_mae", F.min("cv_mae").over(w))
            .withColumn("threshold", (1 + TOLERANCE) * F.col("best_mae")))


def best_model(lb: DataFrame) -> DataFrame:
    """The row with the lowest CV MAE; the smaller position wins a tie."""
    return lb.orderBy(F.col("cv_mae").asc_nulls_last(), "position").limit(1) \
        .select("position", "spec_name", "cv_mae", "cv_rmse", "cv_adj_r2")


def benchmark_gate(lb: DataFrame, benchmark: str) -> DataFrame:
    """Gain of the best model over the benchmark's CV MAE; passes only if strictly better."""
    w = _everything()
    base = F.max(F.when(F.col("spec_name") == benchmark, F.col("cv_mae"))).over(w)
    rows = with_best(lb).withColumn("baseline_mae", base) \
        .where(F.col("position") == F.col("best_position"))
    gain = (F.when(F.col("spec_name") == benchmark, F.lit(0.0))
            .otherwise(F.try_divide(100 * (F.col("baseline_mae") - F.col("cv_mae")),
                                    F.when(F.col("baseline_mae") != 0, F.col("baseline_mae")))))
    return rows.select("baseline_mae", F.col("spec_name").alias("best_spec"),
                       F.col("cv_mae").alias("best_mae"), gain.alias("gain_pct"),
                       (F.col("cv_mae") < F.col("baseline_mae")).alias("passed"))


def compare(lb: DataFrame, benchmark: str, benchmark_position: int = 0) -> DataFrame:
    """The 1% selection of every row, with RMSE, adjusted R² and the gate's gain."""
    w = _everything()
    chosen = parsimony_select(lb, benchmark_position)
    base = F.max(F.when(F.col("spec_name") == benchmark, F.col("cv_mae"))).over(w)
    best_mae = F.min("cv_mae").over(w)
    best_is_benchmark = F.max(F.when(F.col("is_best"), F.col("spec_name") == benchmark)).over(w)
    gain = (F.when(best_is_benchmark, F.lit(0.0))
            .otherwise(F.try_divide(100 * (base - best_mae), F.when(base != 0, base))))
    return (chosen.join(lb.select("spec_name", "cv_rmse", "cv_adj_r2"), "spec_name")
            .select("position", "spec_name", "cv_mae", "cv_rmse", "cv_adj_r2",
                    "within_tolerance", "is_best", "is_selected",
                    gain.alias("gain_pct"), (best_mae < base).alias("passed")))


def parsimony_select(lb: DataFrame, benchmark_position: int = 0) -> DataFrame:
    """Earliest spec (after the benchmark, before the best) within tolerance of the best.

    Falls back to the best itself; if the benchmark is best it is selected.
    """
    w = _everything()
    t = with_best(lb).withColumn("within_tolerance", F.col("cv_mae") <= F.col("threshold"))
    cand = F.min(F.when(F.col("within_tolerance") & (F.col("position") > benchmark_position)
                        & (F.col("position") < F.col("best_position")), F.col("position"))).over(w)
    chosen = (F.when(F.col("best_position") == benchmark_position, F.col("best_position"))
              .otherwise(F.coalesce(cand, F.col("best_position"))))
    t = t.withColumn("selected_position", chosen)
    is_sel = F.col("position") == F.col("selected_position")
    return t.select(
        "position", "spec_name", "cv_mae", "threshold", "within_tolerance",
        (F.col("position") == F.col("best_position")).alias("is_best"),
        is_sel.alias("is_selected"),
        F.when(is_sel, F.col("cv_mae") - F.col("best_mae")).alias("mae_given_up"))


def parsimony_by_size(lb: DataFrame, sizes: DataFrame, benchmark_position: int = 0) -> DataFrame:
    """Within tolerance, the non-benchmark spec with the fewest coefficients
    (ties by position); the benchmark when it is best. ``sizes`` has
    (spec_name, n_coefficients)."""
    w = _everything()
    t = with_best(lb.join(sizes, "spec_name", "left")) \
        .withColumn("within_tolerance", F.col("cv_mae") <= F.col("threshold"))
    eligible = F.col("within_tolerance") & (F.col("position") != benchmark_position)
    pick = F.min_by(F.col("position"),
                    F.when(eligible, F.struct(F.col("n_coefficients"), F.col("position")))).over(w)
    chosen = F.when(F.col("best_position") == benchmark_position,
                    F.col("best_position")).otherwise(pick)
    return t.select("position", "spec_name", "cv_mae",
                    F.col("n_coefficients").cast("int").alias("n_coefficients"), "threshold",
                    "within_tolerance", (F.col("position") == chosen).alias("is_selected"))
