"""Saving and loading a fitted model.

A fitted model is small: fills, levels, coefficients and the CV MAE that
sets its prediction range. It is stored as one JSON document through Spark's
text writer, so it lands on whatever shared file system the path names.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from hedonic.operators.ols import Fit
from hedonic.session import checkpoint_root

FORMAT_VERSION = 1


def to_json(fit: Fit, cv_mae: float | None) -> str:
    return json.dumps({"version": FORMAT_VERSION, "cv_mae": cv_mae, "fit": asdict(fit)},
                      sort_keys=True)


def from_json(text: str) -> tuple[Fit, float | None]:
    doc = json.loads(text)
    if doc.get("version") != FORMAT_VERSION:
        raise ValueError(f"unsupported model format {doc.get('version')!r}")
    return Fit(**doc["fit"]), doc["cv_mae"]


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the selected model of a data folder is kept between jobs: under the
    shared checkpoint folder, named by the data folder."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/hedonic/models/{name}"


def save_model(spark: SparkSession, fit: Fit, cv_mae: float | None, path: str) -> None:
    """Write the model to ``path``, replacing an earlier save."""
    spark.createDataFrame([(to_json(fit, cv_mae),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str) -> tuple[Fit, float | None]:
    row = spark.read.text(path).first()
    if row is None:
        raise FileNotFoundError(f"no model saved at {path}")
    return from_json(row["value"])
