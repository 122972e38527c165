"""Iterative algorithms on a directed graph, given as a materialized table of distinct `src` to `dst` edges.

Node IDs are 64-bit integers. Each iteration is written to the shared checkpoint directory, so query plans stay
short and losing an executor recomputes at most one step. None of the algorithms limits path length.
"""

from ripeness.operators.graph.components import strong_components, weak_components
from ripeness.operators.graph.influence import page_rank
from ripeness.operators.graph.reachability import count_ancestors, nearest_goal

__all__ = [
    "count_ancestors",
    "nearest_goal",
    "page_rank",
    "strong_components",
    "weak_components",
]
