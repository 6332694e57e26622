"""Vectorized union-find for the edges within a single task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its connected component.

    Each pass applies all unions at once: every root hooks onto its smallest neighbouring root, then
    pointer jumping compresses the paths. Converges in a logarithmic number of passes.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
