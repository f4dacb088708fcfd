"""A tree-structured conditional random field (CRF) with binary states and sum-product inference.

A node's unary score for state 1 is the dot product of its features and the weights. Each edge uses
a 2x2 table of pairwise potentials, selected by the child's kind and indexed by the parent and child
states. On a tree, one upward and one downward message pass give exact marginals. With two states,
each message is a single log-odds value. Both passes are vectorized over nodes of the same depth.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A logit large enough to clamp a labelled node to its observed state.
_CLAMP_LOGIT = 200.0


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays. ``kind`` selects the parent edge's potential table."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Indices of the non-root nodes, grouped by increasing depth."""
        ends = np.cumsum(np.bincount(self.depth))
        return np.split(np.argsort(self.depth, kind="stable"), ends[:-1])[1:]


@dataclass(frozen=True)
class TreeField:
    """A CRF with feature ``weights`` and log ``potentials[kind, parent state, child state]``."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(
        self, forest: Forest, evidence: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1 and the expected count of each potential."""
        edge_potentials = self.potentials[forest.kind]
        upward_belief = forest.features @ self.weights + evidence
        upward_messages = np.zeros_like(upward_belief)
        for nodes in reversed(forest.levels):
            edge = edge_potentials[nodes]
            by_parent = np.logaddexp(
                edge[:, :, 0], edge[:, :, 1] + upward_belief[nodes, None]
            )
            upward_messages[nodes] = by_parent[:, 1] - by_parent[:, 0]
            np.add.at(upward_belief, forest.parent[nodes], upward_messages[nodes])

        belief = upward_belief.copy()
        expected_counts = np.zeros_like(self.potentials)
        for nodes in forest.levels:
            joint = edge_potentials[nodes]
            joint[:, 1, :] += (belief[forest.parent[nodes]] - upward_messages[nodes])[
                :, None
            ]
            joint[:, :, 1] += upward_belief[nodes, None]
            by_child = np.logaddexp(joint[:, 0], joint[:, 1])
            belief[nodes] = by_child[:, 1] - by_child[:, 0]
            log_norm = np.logaddexp(by_child[:, 0], by_child[:, 1])
            np.add.at(
                expected_counts,
                forest.kind[nodes],
                np.exp(joint - log_norm[:, None, None]),
            )
        return np.exp(-np.logaddexp(0, -belief)), expected_counts

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for ``labels`` (1: state 1, -1: state 0, 0: unknown)."""
        clamped_probs, clamped_counts = self.marginals(forest, _CLAMP_LOGIT * labels)
        model_probs, model_counts = self.marginals(forest)
        weight_gradient = (clamped_probs - model_probs) @ forest.features
        return np.r_[weight_gradient, (clamped_counts - model_counts).ravel()]

    def trained(
        self, forest: Forest, labels: np.ndarray, steps: int, l2_penalty: float
    ) -> "TreeField":
        """Fit a new CRF by maximizing the mean per-tree log likelihood.

        ``l2_penalty`` regularizes toward this model's parameters. Updates follow Rprop: each
        parameter has its own step size, which grows while its gradient keeps the same sign.
        """
        num_trees = np.count_nonzero(forest.depth == 0)
        params = self.parameters
        step_size = np.full_like(params, 0.1)
        last_direction = np.zeros_like(params)
        for _ in range(steps):
            gradient = self.with_parameters(params).gradient(forest, labels) / num_trees
            direction = np.sign(gradient - l2_penalty * (params - self.parameters))
            step_size *= np.where(direction * last_direction < 0, 0.5, 1.2)
            params = params + step_size * direction
            last_direction = direction
        return self.with_parameters(params)

    @property
    def parameters(self) -> np.ndarray:
        return np.r_[self.weights, self.potentials.ravel()]

    def with_parameters(self, parameters: np.ndarray) -> "TreeField":
        weights, potentials = np.split(parameters, [len(self.weights)])
        return TreeField(weights, potentials.reshape(self.potentials.shape))
