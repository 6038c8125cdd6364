"""Segmentation models as saved tables: everything that labelling later rows takes."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quartier.sources.folders import publish, read_latest


@dataclass
class FixedModel:
    """A segmentation fitted once and then only applied.

    Feature names in vector order, the day host tenure is counted to, the
    scaler's means and standard deviations, and the centres in scaled space.
    """

    features: tuple[str, ...]
    as_of: dt.date | None
    means: list[float]
    stds: list[float]
    centres: list[list[float]]


def save_model(spark: SparkSession, model: FixedModel, folder: str) -> str:
    """Publish ``model`` as the newest version under ``folder`` and return its path.

    Numbers are written in their shortest exact form, so a loaded model labels exactly as the saved one.
    """
    content = vars(model) | {"as_of": model.as_of and model.as_of.isoformat()}
    return publish(spark.createDataFrame([(json.dumps(content),)], "model string").coalesce(1), folder)


def load_model(spark: SparkSession, folder: str) -> FixedModel:
    """The newest model under ``folder``."""
    content = json.loads(read_latest(spark, folder).first()["model"])
    as_of = content["as_of"] and dt.date.fromisoformat(content["as_of"])
    return FixedModel(tuple(content["features"]), as_of, content["means"], content["stds"], content["centres"])
