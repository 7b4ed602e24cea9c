"""A pairwise conditional random field (CRF) for loopy graphs, batched over many small graphs.

Inference uses loopy belief propagation, and training computes gradients from its approximate
marginals (Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction", 2004). Arrays have one row per label and one column per node or edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

UNCLAMPED = -1

Edges = tuple[np.ndarray, np.ndarray]

_PROPAGATION_ROUNDS = 10

# Damping: apply only this fraction of each message update to prevent oscillation in cycles.
_STEP_SIZE = 0.7

# Log-odds bias towards the background label, so it wins when none of a node's features are known.
_INITIAL_BIAS = 6.0

# A node counts as evidence if its features alone put its non-background probability above this.
_MIN_EVIDENCE = 0.75

_MASKED_SCORE = -1e4


@dataclass(frozen=True)
class Graph:
    examples: np.ndarray  # the example, such as a text, that each node belongs to
    features: np.ndarray  # one row of feature keys per template
    fixed: np.ndarray  # each node's clamped label, or UNCLAMPED
    edges: Sequence[Edges]  # the left and right nodes for each edge type


@dataclass(frozen=True)
class RandomField:
    feature_keys: pd.Index
    weights: (
        np.ndarray
    )  # (label, feature); unknown features map to a final all-zero column
    potentials: (
        np.ndarray
    )  # (edge type, left label, right label); shared by all edges of a type

    def likeliest_labels(self, graph: Graph) -> np.ndarray:
        """Return each node's label with the highest marginal probability (0 is the background).

        Labels propagate only from evidence: a labelled node must connect, through labelled nodes,
        to one labelled by its own features. Otherwise dense cycles could reinforce spurious labels.
        """
        scores = self._scores(graph, self._columns(graph))
        is_evidence = _softmax(scores)[0] < 1 - _MIN_EVIDENCE
        reachable = _find_reachable_nodes(is_evidence, graph.edges)
        subgraph_ids = np.cumsum(reachable) - 1
        subgraph_edges = [
            subgraph_ids[endpoints]
            for endpoints in _get_subgraph_edges(reachable, graph.edges)
        ]
        labels = np.zeros(len(reachable), np.int64)
        labels[reachable] = self.propagate(scores[:, reachable], subgraph_edges)[
            0
        ].argmax(axis=0)
        return labels * _find_reachable_nodes(
            is_evidence, _get_subgraph_edges(labels > 0, graph.edges)
        )

    def _columns(self, graph: Graph) -> np.ndarray:
        return self.feature_keys.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )

    def _scores(self, graph: Graph, columns: np.ndarray) -> np.ndarray:
        scores = sum(self.weights.take(indices, axis=1) for indices in columns)
        scores[0] += _INITIAL_BIAS
        labels = np.arange(len(scores))[:, None]
        scores[(graph.fixed != UNCLAMPED) & (graph.fixed != labels)] = _MASKED_SCORE
        return scores

    def propagate(
        self, scores: np.ndarray, edges: Sequence[Edges]
    ) -> tuple[np.ndarray, ...]:
        """Return the node marginals and the expected label-pair counts for each edge type.

        Messages are updated synchronously for a fixed number of iterations, so the result for one
        connected component does not depend on the others.
        """
        # Messages 2k and 2k + 1 go to the left and right endpoints of the edges of type k.
        endpoints = [nodes for edge_group in edges for nodes in edge_group]
        factors = [f for table in np.exp(self.potentials) for f in (table, table.T)]
        messages = [
            np.zeros((len(scores), len(nodes)), scores.dtype) for nodes in endpoints
        ]
        targets, beliefs = np.concatenate(endpoints), scores
        for _ in range(_PROPAGATION_ROUNDS):
            cavity_probs = [
                _softmax(beliefs.take(nodes, 1) - incoming)
                for nodes, incoming in zip(endpoints, messages)
            ]
            for i, factor in enumerate(factors):
                messages[i] += _STEP_SIZE * (
                    np.log(factor @ cavity_probs[i ^ 1]) - messages[i]
                )
            beliefs = scores.copy()
            for label_beliefs, incoming in zip(beliefs, np.hstack(messages)):
                np.add.at(label_beliefs, targets, incoming)

        expected = [
            factor * ((left / (left * (factor @ right)).sum(axis=0)) @ right.T)
            for factor, left, right in zip(
                factors[::2], cavity_probs[::2], cavity_probs[1::2]
            )
        ]
        return _softmax(beliefs), np.array(expected)


def _get_subgraph_edges(
    node_mask: np.ndarray, edges: Sequence[Edges]
) -> list[np.ndarray]:
    return [
        endpoints[:, node_mask[endpoints].all(axis=0)]
        for endpoints in map(np.array, edges)
    ]


def _find_reachable_nodes(
    source_mask: np.ndarray, edges: Sequence[Edges]
) -> np.ndarray:
    """Return a mask of the nodes within `_PROPAGATION_ROUNDS` hops of any source node."""
    reachable = source_mask.copy()
    endpoints = np.hstack(edges)
    for _ in range(_PROPAGATION_ROUNDS):
        reachable[endpoints[:, reachable[endpoints].any(axis=0)]] = True
    return reachable


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp((scores - scores.max(axis=0)).clip(min=-40))
    return exp_scores / exp_scores.sum(axis=0)


def fit_random_field(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int = 50,
    l2_penalty: float = 0.3,
    min_examples: int = 4,
) -> RandomField:
    """Fit a CRF by maximising the L2-regularised log-likelihood of `labels` with Adam.

    Weights start at zero. Features in fewer than `min_examples` examples are dropped to avoid
    overfitting.
    """
    occurrences = pd.DataFrame({"key": graph.features.ravel()})
    occurrences["example"] = np.tile(graph.examples, len(graph.features))
    keys, counts = np.unique(occurrences.drop_duplicates()["key"], return_counts=True)
    keys = pd.Index(keys[counts >= min_examples])
    n_weights = n_labels * (len(keys) + 1)
    parameters = np.zeros(n_weights + len(graph.edges) * n_labels**2, np.float32)
    model = RandomField(
        keys,
        parameters[:n_weights].reshape(n_labels, -1),
        parameters[n_weights:].reshape(-1, n_labels, n_labels),
    )
    columns = model._columns(graph)
    is_known = columns >= 0
    features = columns[is_known]
    nodes = np.nonzero(is_known)[1]
    one_hot = np.eye(n_labels)[:, labels]
    observed = np.array(
        [one_hot[:, left] @ one_hot[:, right].T for left, right in graph.edges]
    )

    moment1 = moment2 = np.zeros(len(parameters))
    for step in range(1, n_steps + 1):
        marginals, expected = model.propagate(
            model._scores(graph, columns), graph.edges
        )
        weight_grads = [
            np.bincount(features, residual[nodes], len(keys) + 1)
            for residual in one_hot - marginals
        ]
        gradient = (
            np.concatenate([*weight_grads, (observed - expected).ravel()])
            - l2_penalty * parameters
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 0.1)
        )
        parameters += 0.4 * (1 - step / (n_steps + 1)) * direction
    return model
