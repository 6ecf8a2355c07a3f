"""Small test graphs and pure Python reference implementations for checking the Spark jobs."""

import random
from collections import Counter, defaultdict

SMALLEST, LARGEST = -(2**63), 2**63 - 1


def path(nodes):
    nodes = list(nodes)
    return list(zip(nodes, nodes[1:]))


def ring(nodes):
    nodes = list(nodes)
    return path([*nodes, nodes[0]])


def star(hub, leaves):
    return [(hub, leaf) for leaf in leaves]


def mixed_graph_edges(seed=1):
    """Build a graph with a star and attached path, random edges, a cycle, a clique and a bowtie.

    Also includes self-loops, null endpoints, duplicate and reversed edges, and extreme node ids.
    """
    rng = random.Random(seed)
    edges = star(0, range(1, 50)) + path(range(49, 62)) + ring(range(70, 81))
    edges += [(rng.randrange(25, 50), rng.randrange(1, 50)) for _ in range(25)]
    edges += [(rng.randrange(100, 140), rng.randrange(100, 140)) for _ in range(55)]
    edges += [(a, b) for a in range(150, 155) for b in range(150, a)]
    edges += (
        ring([160, 161, 162])
        + ring([162, 163, 164])
        + [(170, 170), (171, None), (None, 172)]
    )
    node_ids = rng.sample(range(-500, 500), 200)
    node_ids[7], node_ids[75], node_ids[101] = SMALLEST, LARGEST, 2**53 + 1
    edges = [
        tuple(None if node is None else node_ids[node] for node in edge)
        for edge in edges
    ]
    edges += [(None, None), *edges[:10], *(edge[::-1] for edge in edges[30:45])]
    rng.shuffle(edges)
    return edges


def neighbors(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        for node, neighbor in ((a, b), (b, a)):
            if node is not None:
                adjacency[node] |= {neighbor} - {None, node}
    return dict(adjacency)


def links(edges):
    return {
        (a, b) for a, adjacent in neighbors(edges).items() for b in adjacent if a < b
    }


def bfs_distances(adjacency, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def labels(edges):
    adjacency, node_labels = neighbors(edges), {}
    for node in sorted(adjacency):
        if node not in node_labels:
            node_labels |= dict.fromkeys(bfs_distances(adjacency, node), node)
    return node_labels


def labels_with_sizes(edges):
    node_labels = labels(edges)
    sizes = Counter(node_labels.values())
    return {node: (label, sizes[label]) for node, label in node_labels.items()}


def rows_by_key(df, num_keys=1):
    """Collect ``df`` into a dict keyed by its first ``num_keys`` columns. Keys must be unique."""

    def unwrap(values):
        return values[0] if len(values) == 1 else tuple(values)

    rows = df.collect()
    values_by_key = {unwrap(row[:num_keys]): unwrap(row[num_keys:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def row_multiset(df):
    return Counter(map(tuple, df.collect()))
