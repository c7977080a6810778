"""Hierarchical softmax: a tree of small softmax nodes with one leaf per outcome."""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

BRANCHING_FACTOR = 32

_ROOT_PARENT = -1
_UNUSED_BRANCH_MASS = 1e-9


@dataclass(frozen=True)
class SoftmaxTree:
    """A hierarchical softmax tree stored as flat arrays.

    Branch ``b`` is child ``b % BRANCHING_FACTOR`` of softmax node ``b // BRANCHING_FACTOR``.

    Attributes:
        leaves: The branch that leads to each outcome.
        parents: The branch that leads to each node.
        biases: For each node, the log of each child's fraction of the node's probability mass.
    """

    leaves: np.ndarray
    parents: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray, classes: np.ndarray) -> "SoftmaxTree":
        """Build a tree that selects a class first, then an outcome within that class.

        Classes and outcomes with higher probability mass get shorter paths.
        """
        class_masses = np.bincount(classes, masses)
        sorted_outcomes = np.lexsort((-masses, classes))
        class_offsets = lengths_to_offsets(np.bincount(classes))
        leaves = np.empty(len(masses), np.int64)
        parent_branches = []
        class_branches = _grow_subtree(parent_branches, _ROOT_PARENT, len(class_masses))
        for class_id, class_branch in zip(
            np.argsort(-class_masses, kind="stable"), class_branches
        ):
            outcomes = sorted_outcomes[
                class_offsets[class_id] : class_offsets[class_id + 1]
            ]
            leaves[outcomes] = _grow_subtree(
                parent_branches, class_branch, len(outcomes)
            )

        parents = np.array(parent_branches, np.int64)
        branch_masses = np.full((len(parents), BRANCHING_FACTOR), _UNUSED_BRANCH_MASS)
        if len(parents):
            branch_masses.flat[leaves] = masses
        for node in range(len(parents) - 1, 0, -1):
            branch_masses.flat[parents[node]] = branch_masses[node].sum()
        biases = np.log(
            branch_masses / branch_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        return cls(leaves, parents, biases)

    def paths(self, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of (index into ``outcomes``, branch) for each step of each path."""
        indices = [np.arange(len(outcomes))]
        branches = [self.leaves[outcomes]]
        if not len(self.parents):
            return indices[0][:0], branches[0][:0]
        while len(non_root := np.flatnonzero(branches[-1] >= BRANCHING_FACTOR)):
            indices.append(indices[-1][non_root])
            branches.append(self.parents[branches[-1][non_root] // BRANCHING_FACTOR])
        return np.concatenate(indices), np.concatenate(branches)


def _grow_subtree(parents: list[int], root_branch: int, n_leaves: int) -> np.ndarray:
    """Add nodes under ``root_branch`` until it has ``n_leaves`` free branches.

    Extends ``parents`` in place and returns the free branches, shallowest first.
    """
    n_new_nodes = -(-(n_leaves - 1) // (BRANCHING_FACTOR - 1))
    branches = np.append(
        root_branch,
        BRANCHING_FACTOR * len(parents) + np.arange(n_new_nodes + n_leaves - 1),
    )
    parents.extend(branches[:n_new_nodes].tolist())
    return branches[n_new_nodes:]
