"""Shared inputs of the modelling jobs: tables, spec ladder, model frames.

``SalesData`` reads the spec table once, validates the main ladder against
the leakage guard before anything is fitted, and builds the model frame the
cross-validation passes share. That frame is cached once, so the statistics,
moments and scoring passes re-read a narrow table instead of re-running the
scan and the fold join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators import crossval, design, guard, records
from hedonic.plans import sales as S
from hedonic.session import cache_for_passes, is_small, spread_by_key
from hedonic.sources.tables import Tables
from hedonic.specs import Ladder, ModelSpec, read_specs, union_terms

HASH_FOLDS = 5
HASH_SEED = 42


class SpecError(ValueError):
    """A spec uses forbidden or unknown columns."""


class SalesData:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    @cached_property
    def ladder(self) -> Ladder:
        return read_specs(self.tables.model_specs)

    @property
    def main(self) -> list[ModelSpec]:
        return self.ladder.main()

    def spec(self, name: str) -> ModelSpec:
        return self.ladder.by_name(name)

    @property
    def benchmark(self) -> ModelSpec:
        """The constant spec of the main ladder, which every model must beat."""
        for s in self.main:
            if s.is_constant:
                return s
        raise SpecError("the main ladder has no constant spec to serve as the benchmark")

    def guard_table(self) -> DataFrame:
        return guard.leakage_guard(self.tables.model_specs, self.tables.house_sales.columns)

    def check_main_specs(self) -> None:
        """Raise before fitting when a main-ladder spec fails the leakage guard.

        Uses the spec rows already read and the table schema, so the check
        costs no Spark job; ``guard_table`` reports the same rule as a table.
        """
        columns = set(self.tables.house_sales.columns)
        bad = []
        for s in self.main:
            forbidden, unknown = guard.spec_violations(s, columns)
            if forbidden or unknown:
                bad.append(f"{s.name} (forbidden {forbidden}, unknown {unknown})")
        if bad:
            raise SpecError("specs fail the leakage guard: " + "; ".join(bad))

    def labelled(self) -> DataFrame:
        return self.tables.house_sales.where(F.col(S.LABEL).isNotNull())

    def plan(self, folds: str = "plan") -> DataFrame | Column:
        """The supplied folds as a table, or hash folds as a column of the sale."""
        if folds == "plan":
            return self.tables.fold_plan
        if folds == "hash":
            return records.fold_of(F.col(S.KEY), HASH_FOLDS, HASH_SEED)
        raise ValueError(f"unknown fold source {folds!r}")

    def frame(self, specs: list[ModelSpec] | None = None, folds: str | None = "plan",
              keep: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
        """Model frame of ``specs`` (default: the main ladder), cached when ``keep``."""
        return self._frame(specs, folds, keep, carry)[0]

    def _frame(self, specs, folds, keep, carry, sales=None):
        specs = self.main if specs is None else specs
        plan = folds if isinstance(folds, Column) else self.plan(folds) if folds else None
        sales = self.tables.house_sales if sales is None else sales
        rows = sales
        if isinstance(plan, DataFrame):
            # Keys take many times the room in memory that they take in files.
            plan = plan.hint("merge")
            if keep:
                rows = spread_by_key(sales, S.KEY)
        f = design.model_frame(rows, specs, S.KEY, S.LABEL, S.MODEL_NUMERICS, plan, carry=carry)
        if not keep:
            return f, None
        if is_small(sales):
            # A small table would otherwise reach the per-row passes in one or
            # two partitions; spread it so they use every core.
            f = f.repartition(self.spark.sparkContext.defaultParallelism)
        f = cache_for_passes(f)
        numeric, categorical, _ = union_terms(specs)
        return f, design.frame_profile(f, numeric, categorical)

    def fits(self, specs: list[ModelSpec] | None = None, folds: str | Column | None = "plan",
             approx: bool = False, carry: tuple[str, ...] = (),
             all_medians: bool = False, design_only: bool = False, growing: bool = False,
             sales: DataFrame | None = None) -> crossval.LadderFits:
        """Fit ``specs`` on every training set (cross-validation folds and full data).

        ``all_medians`` also computes per-fold fill medians of terms that have
        no missing value (they never change a prediction, only reports).
        ``growing`` folds learn from those before them only. ``sales`` replaces the
        table of sales.
        """
        self.check_main_specs()
        specs = self.main if specs is None else specs
        frame, profile = self._frame(specs, folds, True, carry, sales)
        return crossval.fit_ladder(frame, specs, S.KEY, approx=approx,
                                   with_folds=folds is not None, profile=profile,
                                   all_medians=all_medians, design_only=design_only, growing=growing)

    def repeated_metrics(self, draws: dict[int, Column]) -> DataFrame:
        """Held-out errors of the main ladder for several draws of folds."""
        self.check_main_specs()
        frame, profile = self._frame(self.main, None, True, ())
        return crossval.repeated_metrics(frame, self.main, S.KEY, draws, profile)

    def selection(self, carry: tuple[str, ...] = ()) -> "Selection":
        """Cross-validate the ladder, apply the 1% rule, keep the full-data fits."""
        from hedonic.operators import selection as sel
        lf = self.fits(carry=carry)
        lb = crossval.leaderboard(crossval.fold_metrics(lf))
        row = (sel.parsimony_select(lb, self.benchmark.position)
               .where("is_selected").select("spec_name", "cv_mae").first())
        return Selection(lf, row["spec_name"], row["cv_mae"])


class Selection:
    """The selected spec, its CV MAE and the ladder fits it came from."""

    def __init__(self, fits: crossval.LadderFits, spec: str, cv_mae: float):
        self.fits = fits
        self.spec = spec
        self.cv_mae = cv_mae

    @property
    def fit(self):
        return self.fits.full_fit(self.spec)
