"""Connected components whose rounds are stored like the other intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quartier.llm.tables import stored
from quartier.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge (a, b) to another one; see the operator for details."""
    return components.connected_components(edges, keep=lambda now: stored(now, "edges"))
