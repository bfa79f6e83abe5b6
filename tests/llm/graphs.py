"""Connected components by depth-first search, used as a reference for the distributed implementation."""

from collections import defaultdict
from collections.abc import Iterable


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids: dict[int, int] = {}
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return [component_ids[node] for node in range(num_nodes)]
