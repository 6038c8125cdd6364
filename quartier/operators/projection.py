"""The plane on which vectors spread most, for plots."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def main_directions(df: DataFrame, vec: str, count: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Unit directions of greatest variance (one a row), and the share of the total variance that each keeps.

    A direction's entry of greatest absolute value is positive, so that plots of two runs aren't mirrored.
    """
    fitted = PCA(k=count, inputCol="_v", outputCol="_projected").fit(df.select(array_to_vector(F.col(vec)).alias("_v")))
    directions = fitted.pc.toArray().T
    largest = np.abs(directions).argmax(axis=1)
    return directions * np.sign(directions[np.arange(count), largest])[:, None], fitted.explainedVariance.toArray()


def along(vec: str, direction: np.ndarray) -> Column:
    """Dot product of a vector column with a direction."""
    return sum((F.col(vec)[s] * float(w) for s, w in enumerate(direction)), F.lit(0.0))
