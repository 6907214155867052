"""Brute-force reference implementations for testing the distributed graph and text algorithms."""

import numpy as np


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in component_by_node[source]:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def pagerank(adjacency, damping=0.85):
    """Solve the PageRank equations directly. ``adjacency`` maps each node to its set of neighbours."""
    node_index = {node: i for i, node in enumerate(adjacency)}
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for node, neighbours in adjacency.items():
        for target in neighbours or adjacency:
            transitions[node_index[target], node_index[node]] = 1 / len(
                neighbours or adjacency
            )
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions,
        np.full(num_nodes, 1 - damping) / max(num_nodes, 1),
    )
    return dict(zip(node_index, scores))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
