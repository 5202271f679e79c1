"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable, Sequence

import numpy as np


def components(edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected components of a graph, ignoring self-loops."""
    groups: list[set[int]] = []
    for endpoints in map(set, edges):
        if len(endpoints) == 2:
            merged = endpoints.union(*[group for group in groups if group & endpoints])
            groups = [group for group in groups if not group & endpoints] + [merged]
    return groups


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(differences).mean() + 1) / 2
