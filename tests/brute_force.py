"""Naive reference implementations used to verify the algorithms' results."""

from collections import Counter

import numpy as np


def edit_distance(source, target):
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def find_connected_components(edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def page_rank(edges, damping=0.85):
    """Compute each node's PageRank by solving the linear system for the fixed point."""
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for source, target in edges:
        adjacency[index[target], index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(system, np.full(len(index), 1 - damping)),
            strict=True,
        )
    )


def fit_bradley_terry(results):
    """Fit Bradley-Terry strengths to (winner, loser) pairs by fixed-point iteration."""
    pair_counts = Counter(results)
    wins = Counter(winner for winner, _ in results)
    strengths = {team: 1.0 for pair in pair_counts for team in pair}
    for _ in range(5000):
        denominators = {
            team: 4 / (strength + 1) for team, strength in strengths.items()
        }
        for pair, count in pair_counts.items():
            for team in pair:
                denominators[team] += count / (strengths[pair[0]] + strengths[pair[1]])
        strengths = {team: (wins[team] + 2) / denominators[team] for team in strengths}
    return strengths


def expected_remaining_runs(overs):
    """Return (observation count, expected runs) by state from (match, over, runs, wickets) rows."""
    observed, wickets_lost = {}, Counter()
    for match, over, runs, wickets in sorted(overs):
        if wickets_lost[match] < 10:
            observed.setdefault((over, wickets_lost[match]), []).append((runs, wickets))
        wickets_lost[match] += wickets
    expected = {}
    for over, lost in sorted(observed, reverse=True):
        outcomes = [
            r + expected.get((over + 1, lost + w), 0) for r, w in observed[over, lost]
        ]
        expected[over, lost] = sum(outcomes) / len(outcomes)
    return {state: (len(observed[state]), runs) for state, runs in expected.items()}
