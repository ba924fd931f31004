"""A tree-structured conditional random field (CRF) with binary node labels.

A labelling's unnormalised log probability is the sum of the unary potentials of its positive nodes
and a pairwise potential for each parent-child edge. On a tree, sum-product belief propagation
gives exact marginals in one upward and one downward pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Per-node arrays of parent index (-1 for roots), depth, feature indices and edge kind."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    edge_kinds: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first, to batch message passing across trees."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])


@dataclass(frozen=True)
class TreeCrf:
    """A CRF with ``node_weights[feature]`` and ``edge_weights[kind, parent_label, child_label]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        trees: Trees,
        labels: np.ndarray,
        n_features: int,
        n_edge_kinds: int,
        l2_penalty: float = 0.3,
        max_iter: int = 120,
    ) -> "TreeCrf":
        """Maximise the log likelihood minus ``l2_penalty`` times half the squared weight norm.

        Each edge kind learns an offset from a shared potential, so rare kinds shrink towards it.
        """
        children = np.flatnonzero(trees.parents >= 0)
        edge_bins = (4 * trees.edge_kinds[children] + np.arange(4)[:, None]).ravel()
        features = np.ascontiguousarray(trees.features.T)

        def build_model(weights: np.ndarray) -> TreeCrf:
            edges = weights[n_features:].reshape(-1, 2, 2)
            return cls(weights[:n_features], edges[0] + edges[1:])

        def expected_counts(
            marginals: np.ndarray, conditionals: np.ndarray
        ) -> np.ndarray:
            """Compute the expected feature count for each weight."""
            nodes = sum(
                np.bincount(column, marginals, n_features) for column in features
            )
            p_parent, (p0, p1) = (
                marginals[trees.parents[children]],
                conditionals[:, children],
            )
            joint = [
                (1 - p_parent) * (1 - p0),
                (1 - p_parent) * p0,
                p_parent * (1 - p1),
            ]
            edges = np.bincount(
                edge_bins, np.concatenate([*joint, p_parent * p1]), 4 * n_edge_kinds
            )
            return np.concatenate([nodes, edges.reshape(-1, 4).sum(axis=0), edges])

        observed = expected_counts(
            labels.astype(float), np.array([labels, labels], float)
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, conditionals, log_partition = build_model(weights).infer(trees)
            loss = (
                log_partition - weights @ observed + l2_penalty / 2 * weights @ weights
            )
            return (
                loss,
                expected_counts(marginals, conditionals)
                - observed
                + l2_penalty * weights,
            )

        return build_model(
            _minimise_lbfgs(loss_and_gradient, np.zeros(len(observed)), max_iter)
        )

    def infer(self, trees: Trees) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals P(node = 1), conditionals P(node = 1 | parent label) and log Z."""
        roots, *levels = trees.levels
        # Log odds from each node's own features. The upward pass adds its children's messages.
        belief = self.node_weights[trees.features].sum(axis=1)
        conditionals = np.zeros((2, len(belief)))
        log_partition = 0.0
        for nodes in reversed(levels):
            neg_scores, pos_scores = self.edge_weights[trees.edge_kinds[nodes]].T
            pos_scores = pos_scores + belief[nodes]
            messages = np.logaddexp(neg_scores, pos_scores)
            conditionals[:, nodes] = np.exp(pos_scores - messages)
            np.add.at(belief, trees.parents[nodes], messages[1] - messages[0])
            log_partition += messages[0].sum()

        root_log_z = np.logaddexp(0, belief[roots])
        marginals = np.empty(len(belief))
        marginals[roots] = np.exp(belief[roots] - root_log_z)
        for nodes in levels:
            p_parent = marginals[trees.parents[nodes]]
            marginals[nodes] = (1 - p_parent) * conditionals[
                0, nodes
            ] + p_parent * conditionals[1, nodes]
        return marginals, conditionals, log_partition + root_log_z.sum()


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(x), []
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-4:
            break
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + s * (alpha - y @ direction / (s @ y))

        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history = [*history[-29:], (direction, trial[1] - gradient)]
        x, (loss, gradient) = x + direction, trial
    return x
