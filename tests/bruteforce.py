"""Brute-force cross-validation with pandas and NumPy, as an independent check.

Every fold's pipeline is rebuilt from scratch on the training rows: fills
are the training medians of the derived terms, levels are the training
levels in code-point order with the first dropped, and the coefficients come
from ``numpy.linalg.lstsq`` on the centred design (minimum norm).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

TERMS = {
    "gr_liv_area_sq": lambda d: d.gr_liv_area * d.gr_liv_area,
    "year_built_sq": lambda d: d.year_built * d.year_built,
    "lot_area_sq": lambda d: d.lot_area * d.lot_area,
    "qual_x_area": lambda d: d.overall_qual * d.gr_liv_area,
    "kestrel_x_area": lambda d: d.gr_liv_area * (d.neighborhood == "KestrlHt").astype(float),
    "built_x_cond": lambda d: d.year_built * d.overall_cond,
}
CATEGORIES = ["neighborhood", "ms_zoning", "kitchen_qual", "exter_qual"]
NUMERICS = ["overall_qual", "overall_cond", "gr_liv_area", "total_bsmt_sf", "garage_cars",
            "year_built", "lot_area", "full_bath", "tot_rms_abv_grd"]


def labelled_frame(folder: str, with_plan: bool = True) -> pd.DataFrame:
    hs = pd.read_parquet(f"{folder}/house_sales.parquet")
    hs = hs[hs.sale_price.notna()].copy()
    if with_plan:
        fp = pd.read_parquet(f"{folder}/fold_plan.parquet")
        hs = hs.merge(fp, on="sale_id", how="left")
    for c in NUMERICS + ["sale_price"]:
        hs[c] = hs[c].astype("float64")
    for name, f in TERMS.items():
        hs[name] = f(hs)
    for c in CATEGORIES:
        hs[c] = hs[c].astype(object).where(hs[c].notna(), "Missing")
    return hs


def specs(folder: str) -> list[dict]:
    s = pd.read_parquet(f"{folder}/model_specs.parquet")
    s = s[s.ladder == "main"].sort_values("position")
    return [dict(name=r.spec_name, position=int(r.position), numeric=list(r.numeric),
                 categorical=list(r.categorical)) for r in s.itertuples()]


def fit(train: pd.DataFrame, spec: dict):
    fills, levels = {}, {}
    for t in spec["numeric"]:
        if train[t].notna().sum() == 0:
            continue
        fills[t] = float(train[t].median())
    for c in spec["categorical"]:
        levels[c] = sorted(train[c].unique())

    def design(d: pd.DataFrame) -> np.ndarray:
        parts = [d[t].fillna(m).to_numpy() for t, m in fills.items()]
        for c, lv in levels.items():
            parts += [(d[c] == x).astype(float).to_numpy() for x in lv[1:]]
        return np.column_stack(parts) if parts else np.zeros((len(d), 0))

    x = design(train)
    y = train.sale_price.to_numpy()
    xm, ym = x.mean(axis=0), y.mean()
    # Standardise before solving: raw squares of years are nearly collinear
    # with the years, and an unscaled solve loses digits.
    sd = (x - xm).std(axis=0)
    sd[sd == 0] = 1.0
    beta = np.linalg.lstsq((x - xm) / sd, y - ym, rcond=None)[0] / sd
    b0 = ym - xm @ beta
    return (lambda d: b0 + design(d) @ beta), beta, b0, fills, levels


def fold_metrics(folder: str) -> pd.DataFrame:
    d = labelled_frame(folder)
    d = d[d.fold.notna()]
    out = []
    folds = sorted(d.fold.unique())
    for s in specs(folder):
        if not s["numeric"] and not s["categorical"]:
            continue
        for f in folds:
            tr, va = d[d.fold != f], d[d.fold == f]
            predict, beta, *_ = fit(tr, s)
            y = va.sale_price.to_numpy()
            e = y - predict(va)
            sst = ((y - y.mean()) ** 2).sum()
            r2 = 1 - (e ** 2).sum() / sst if sst > 0 else 0.0
            n, p = len(va), len(beta)
            adj = 1 - (1 - r2) * (n - 1) / (n - p - 1) if n - p - 1 > 0 else None
            out.append(dict(spec_name=s["name"], fold=int(f), n_valid=n, p=p,
                            mae=np.abs(e).mean(), rmse=np.sqrt((e ** 2).mean()), r2=r2,
                            adjusted_r2=adj))
    return pd.DataFrame(out)
