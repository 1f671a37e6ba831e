"""Graph algorithms over an edge DataFrame with integer ``src`` and ``dst`` columns.

Iterative algorithms checkpoint their state to the shared directory, so query plans stay short and
a lost executor costs a few iterations at most. No node's adjacency list is collected in one place.
"""

from tallyhouse.operators.graph.arrivals import earliest_arrivals
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.rank import page_rank
from tallyhouse.operators.graph.triangles import directed_triangles

__all__ = [
    "connected_components",
    "directed_triangles",
    "earliest_arrivals",
    "page_rank",
]
