"""Merging of linked rows inside one task."""

from __future__ import annotations

import numpy as np


def merge_links(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place.

    ``roots[i]`` is the smallest index in the group of ``i``, before and after the call.
    """
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, deeper := roots[roots]):
            roots[:] = deeper
