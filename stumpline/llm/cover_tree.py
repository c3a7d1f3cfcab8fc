"""Maximum inner product search between two blocks of vectors, using dual cover trees.

The trees follow Beygelzimer, Kakade and Langford (2006), and the bounds Curtin and Ram (2014).
"""

from collections import deque
from collections.abc import Iterator

import numpy as np

from stumpline.llm.batches import sizes_to_offsets, concat_ranges

# The covering radius shrinks by this factor from a node to its children.
_BASE = 1.3
# Widen bounds by this fraction of the product of the norms, so rounding never prunes a tie.
_ROUNDING_TOLERANCE = 1e-6
_GROUPS_PER_BATCH = 64


class CoverTree:
    """An array-backed cover tree. Node 0 is the root, and each point is the centre of one leaf.

    A node shares its centre with its first child, so the nodes of any cut have distinct centres.
    """

    def __init__(self, points: np.ndarray):
        points = points.astype(np.float64)
        centres, radii, child_counts = [], [], []
        queue = deque([np.arange(len(points))])
        while queue:
            members = queue.popleft()
            radius, children = (
                _split_ball(points[members]) if len(members) > 1 else (0.0, [])
            )
            centres.append(members[0])
            radii.append(radius)
            child_counts.append(len(children))
            queue.extend(members[child] for child in children)
        self.centre = np.array(centres)
        self.radius = np.array(radii)
        self.child_count = np.array(child_counts)
        self.first_child = sizes_to_offsets(self.child_count)[:-1] + 1
        self.vector = points[self.centre]
        self.length = np.linalg.norm(self.vector, axis=1)

    def refined(self, nodes: np.ndarray) -> np.ndarray:
        """Expand internal nodes into their children, keeping leaves unchanged."""
        counts = self.child_count[nodes]
        return concat_ranges(
            np.where(counts > 0, self.first_child[nodes], nodes), np.maximum(counts, 1)
        )


def find_top_k_candidates(
    query_tree: CoverTree, data_tree: CoverTree, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (query, data) index pairs that cover each query's top ``k``, including ties.

    Both trees are traversed together, expanding the side with the larger radius first. Each batch
    of sibling query nodes tracks the data nodes that haven't been pruned for it.
    """
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        query_nodes, data_nodes = stack.pop()
        is_candidate = may_contain_top_k(
            query_tree, query_nodes, data_tree, data_nodes, k
        )
        is_expandable = is_candidate & (data_tree.child_count[data_nodes] > 0)
        max_radius = np.where(is_expandable, data_tree.radius[data_nodes], -1.0).max(
            axis=1
        )
        expand_query = (query_tree.child_count[query_nodes] > 0) & (
            query_tree.radius[query_nodes] > max_radius
        )
        for row in np.flatnonzero(expand_query):
            children = query_tree.refined(query_nodes[row : row + 1])
            candidates = data_nodes[is_candidate[row]]
            for start in range(0, len(children), _GROUPS_PER_BATCH):
                stack.append((children[start : start + _GROUPS_PER_BATCH], candidates))

        expand_data = ~expand_query & (max_radius >= 0)
        is_done = ~expand_query & (max_radius < 0)
        if expand_data.any():
            stack.append(
                (
                    query_nodes[expand_data],
                    data_tree.refined(
                        data_nodes[is_candidate[expand_data].any(axis=0)]
                    ),
                )
            )
        if is_done.any():
            rows, columns = np.nonzero(is_candidate[is_done])
            yield query_tree.centre[query_nodes[is_done][rows]], data_tree.centre[
                data_nodes[columns]
            ]


def may_contain_top_k(
    query_tree: CoverTree,
    query_nodes: np.ndarray,
    data_tree: CoverTree,
    data_nodes: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the (query node, data node) pairs that may contain a top-``k`` match.

    The radii bound how far a score can deviate from that of the two centres. Data node centres are
    actual data points, so every query under a query node has ``k`` scores at or above their
    ``k``-th largest lower bound. Data nodes whose upper bound is below that value are pruned.
    """
    if len(data_nodes) <= k:
        return np.ones((len(query_nodes), len(data_nodes)), bool)
    scores = query_tree.vector[query_nodes] @ data_tree.vector[data_nodes].T
    radius = query_tree.radius[query_nodes]
    max_norm = query_tree.length[query_nodes] + query_tree.radius[query_nodes]
    margin = np.outer(
        radius + _ROUNDING_TOLERANCE * max_norm, data_tree.length[data_nodes]
    )
    kth_lower_bound = np.partition(scores - margin, -k, axis=1)[:, -k, None]
    return (
        scores
        + margin
        + np.outer((1 + _ROUNDING_TOLERANCE) * max_norm, data_tree.radius[data_nodes])
        >= kth_lower_bound
    )


def _split_ball(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the radius around the first point, and a cover by smaller balls with separated centres."""
    points = points - points[0]
    sq_norms = np.square(points).sum(axis=1)
    if not sq_norms.any():
        return 0.0, list(np.arange(len(points))[:, None])
    sq_child_radius = sq_norms.max() / _BASE**2
    is_unassigned = np.ones(len(points), bool)
    balls = []
    for centre in range(len(points)):
        if is_unassigned[centre]:
            sq_distances = (
                sq_norms[centre:]
                - 2 * (points[centre:] @ points[centre])
                + sq_norms[centre]
            )
            members = centre + np.flatnonzero(
                is_unassigned[centre:] & (sq_distances <= sq_child_radius)
            )
            is_unassigned[members] = False
            balls.append(members)
    return float(np.sqrt(sq_norms.max())), balls
