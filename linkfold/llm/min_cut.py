"""Minimum-cost binary labeling of a small graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    terminal_caps: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the smallest minimum cut.

    A positive terminal capacity connects the source to a node; a negative one connects the node to
    the sink. Each edge (a, b, capacity) is undirected and gives the cost of separating a and b.
    """
    excess = list(terminal_caps)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    # Augment along shortest paths from one node at a time. Once a node's excess cannot reach the
    # sink, every node reachable from it is fixed on the source side and skipped by later searches.
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, target = _find_augmenting_path(
                start, residual, excess, on_source_side
            )
            if target is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], target
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start], -excess[target], *(residual[a][b] for a, b in path)
            )
            excess[start] -= flow
            excess[target] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first for the nearest node with residual capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if (
                capacity
                and neighbor not in predecessors
                and not on_source_side[neighbor]
            ):
                predecessors[neighbor] = node
                if excess[neighbor] < 0:
                    return predecessors, neighbor
                queue.append(neighbor)
    return predecessors, None
