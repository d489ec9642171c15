"""Skip-chain conditional random field (Sutton and McCallum, 2004).

Skip edges introduce cycles, so marginals are approximated with loopy belief propagation, and
training uses them to estimate the likelihood gradient. Arrays have one row per label and one column
per node or edge, so each step is vectorised over many documents.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Messages propagate one edge per iteration. A fixed count keeps results independent of batching.
INFERENCE_ITERATIONS = 5
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5
_REG_PARAM = 0.02


class Graph(NamedTuple):
    """Feature indices and values (one row per node), and edge endpoints (one array per type)."""

    features: np.ndarray
    values: np.ndarray
    edges: list[np.ndarray]

    def among(self, node_mask: np.ndarray) -> "Graph":
        """Return a graph where nodes outside the mask have no features or edges to train on."""
        edges = [
            endpoints[:, node_mask[endpoints].all(axis=0)] for endpoints in self.edges
        ]
        return Graph(self.features, self.values * node_mask[:, None], edges)


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: ``weights`` per feature and label, and ``costs`` per edge type.

    An edge incurs its cost only when its endpoints have different labels, so edges can propagate
    a label but never favour one on their own.
    """

    weights: np.ndarray
    costs: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return self._propagate(graph)[0]

    def gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the log-likelihood of ``labels`` for the weights and costs."""
        marginals, outgoing = self._propagate(graph)
        features = graph.features.ravel()
        weight_grads = [
            np.bincount(
                features, (graph.values * residual[:, None]).ravel(), len(self.weights)
            )
            for residual in np.eye(len(marginals))[:, labels] - marginals
        ]
        cost_grads = []
        for (src, dst), potential, messages in zip(
            graph.edges, np.exp(-self.costs), outgoing
        ):
            same_mass = messages.prod(axis=1).sum(axis=0)
            diff_mass = potential * (1 - same_mass)
            cost_grads.append(
                (
                    diff_mass / (same_mass + diff_mass) - (labels[src] != labels[dst])
                ).sum()
            )
        return np.array(weight_grads).T, np.array(cost_grads)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run loopy belief propagation and return the node marginals and node-to-edge messages."""
        unary = np.einsum(
            "nfl,nf->ln", self.weights[graph.features], graph.values, order="C"
        )
        beliefs, incoming = unary, [0] * len(graph.edges)
        for _ in range(INFERENCE_ITERATIONS):
            outgoing = [
                _softmax(beliefs[:, endpoints] - prev)
                for endpoints, prev in zip(graph.edges, incoming)
            ]
            incoming = [
                np.log(potential + (1 - potential) * node_messages[:, ::-1])
                for potential, node_messages in zip(np.exp(-self.costs), outgoing)
            ]
            beliefs = unary.copy()
            for endpoints, edge_messages in zip(graph.edges, incoming):
                for label_beliefs, messages in zip(beliefs, edge_messages):
                    label_beliefs += np.bincount(
                        endpoints.ravel(), messages.ravel(), len(label_beliefs)
                    )
        return _softmax(beliefs), outgoing


def fit_field(
    graph: Graph, labels: np.ndarray, num_features: int, num_labels: int
) -> RandomField:
    """Fit the CRF by maximising the L2-regularised log-likelihood of the node labels with Adam.

    Feature 0 is reserved for unknown features, and its weight is fixed at 0.
    """
    model = RandomField(
        np.zeros((num_features, num_labels)), np.zeros(len(graph.edges))
    )
    params = (model.weights, model.costs)
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, _TRAINING_STEPS + 1):
        grads = model.gradients(graph, labels)
        for param, (first_moment, second_moment), grad in zip(params, moments, grads):
            grad = grad - _REG_PARAM * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.05 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.95**step)) + 0.1
            param += _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        model.weights[0] = 0
        model.costs.clip(0, out=model.costs)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
