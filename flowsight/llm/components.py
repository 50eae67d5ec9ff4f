"""Links within one group, reduced to the fewest that keep it connected."""

from __future__ import annotations

import numpy as np


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links between nodes 0 to n-1 that keep the components of the given ones."""
    label = np.arange(n)
    while True:
        best = label.copy()
        np.minimum.at(best, label[left], label[right])
        np.minimum.at(best, label[right], label[left])
        new = best[label]
        while (best[new] != new).any():
            new = best[new]
        if (new == label).all():
            break
        label = new
    joined = np.flatnonzero(label != np.arange(n))
    return joined, label[joined]
