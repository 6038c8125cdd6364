"""Vector arithmetic written as plain column expressions.

Distances to a handful of centres are expanded slot by slot into ordinary
arithmetic, so Spark generates code for them instead of calling Python or
interpreting higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Centres = Sequence[Sequence[float]]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(vec: Column | str, centre: Sequence[float] | Column, dims: int) -> Column:
    """Squared Euclidean distance between an array column and one centre.

    ``centre`` is either a list of numbers (inlined as literals) or an array
    column holding the centre.
    """
    v = _col(vec)
    terms = []
    for s in range(dims):
        c = F.lit(float(centre[s])) if not isinstance(centre, Column) else centre[s]
        terms.append(F.pow(v[s] - c, F.lit(2.0)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def squared_distances(vec: Column | str, centres: Centres | Column, k: int, dims: int) -> Column:
    """Array of squared distances to each of ``k`` centres (NULL for a missing centre)."""
    if isinstance(centres, Column):
        return F.array(*[squared_distance(vec, centres[j], dims) for j in range(k)])
    return F.array(*[squared_distance(vec, centres[j], dims) for j in range(k)])


def nearest(distances: Column) -> tuple[Column, Column]:
    """Index of the smallest entry (ties to the lowest index) and that entry.

    NULL entries, such as centres a group does not have, are ignored.
    """
    best = F.array_min(distances)
    index = (F.array_position(distances, best) - 1).cast("int")
    return index, best


def assign_nearest(vec: Column | str, centres: Centres | Column, k: int, dims: int) -> tuple[Column, Column]:
    """Label of the nearest centre and the Euclidean distance to it."""
    index, best = nearest(squared_distances(vec, centres, k, dims))
    return index, F.sqrt(best)


def with_nearest(df, vec: str, centres: Centres | Column, k: int, dims: int,
                 keep: Sequence[str] = (), label: str = "cluster", distance: str = "distance"):
    """Add the nearest centre's label and distance to ``df``.

    The squared distances are projected once into a helper column and read
    twice (minimum and its position), which keeps the expression tree small.
    """
    staged = df.select(*keep, squared_distances(vec, centres, k, dims).alias("_d2"))
    index, best = nearest(F.col("_d2"))
    return staged.select(*keep, index.alias(label), F.sqrt(best).alias(distance))
