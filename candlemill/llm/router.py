"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner,
"Learning Space Partitions for Nearest Neighbor Search", 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network then learns to predict which partitions contain a vector's neighbours, which generalises
the partitioning to unseen vectors.
"""

from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import counts_to_offsets
from candlemill.llm.learning import Adam, softmax

GRAPH_DEGREE = 15
SMOOTHING_STEPS = 40
REFINEMENT_STEPS = 8
MAX_IMBALANCE = 1.1
HIDDEN_UNITS = 256
TRAINING_STEPS = 600
TRAINING_BATCH_SIZE = 256


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores each partition for a normalised vector."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.hidden_weights)

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def hidden(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.maximum(unit_vectors @ self.hidden_weights + self.hidden_bias, 0)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        logits = self.hidden(_normalise_vectors(vectors)) @ self.weights + self.bias
        return np.argsort(-logits, axis=1, kind="stable")


def fit_router(sample: np.ndarray, levels: int, seed: int = 0) -> Router:
    """Train a router over ``2 ** levels`` partitions for maximum inner product search."""
    rng = np.random.default_rng(seed)
    graph = build_neighbour_graph(sample, min(GRAPH_DEGREE, len(sample) - 1))
    partition_ids = partition_graph(graph, levels, rng)
    labels = np.column_stack([partition_ids, partition_ids[graph]])
    return _train(
        _normalise_vectors(sample),
        _count_labels_per_row(labels, 2**levels) / labels.shape[1],
        rng,
    )


def build_neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return each vector's top ``degree`` neighbours by inner product, excluding itself."""
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), TRAINING_BATCH_SIZE):
        distances = -vectors[start : start + TRAINING_BATCH_SIZE] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + TRAINING_BATCH_SIZE] = np.argpartition(
            distances, degree, axis=1
        )[:, :degree]
    return graph


def partition_graph(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign partition ids by ``levels`` spectral bisections, then refine to reduce the edge cut."""
    num_nodes, num_partitions = len(graph), 2**levels
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        partition_ids = _bisect(graph, partition_ids, rng)
    capacity = int(np.ceil(MAX_IMBALANCE * num_nodes / num_partitions))
    for _ in range(REFINEMENT_STEPS):
        votes = _count_labels_per_row(partition_ids[graph], num_partitions)
        np.add.at(votes, (graph, partition_ids[:, None]), 1)
        targets = votes.argmax(axis=1)
        gains = votes.max(axis=1) - votes[np.arange(num_nodes), partition_ids]
        free_capacity = capacity - np.bincount(partition_ids, minlength=num_partitions)
        should_move = (gains > 0) & (
            _rank_within_groups(targets, -gains) < free_capacity[targets]
        )
        partition_ids = np.where(should_move, targets, partition_ids)
    return partition_ids


def _bisect(
    graph: np.ndarray, partition_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Split each partition at the median of random values iteratively smoothed along its edges."""
    num_nodes = len(graph)
    sizes = np.bincount(partition_ids)
    src, columns = np.nonzero(partition_ids[graph] == partition_ids[:, None])
    dst = graph[src, columns]
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    degrees = np.maximum(np.bincount(src, minlength=num_nodes), 1)
    values = rng.standard_normal(num_nodes)
    for _ in range(SMOOTHING_STEPS):
        values = values / 2 + np.bincount(src, values[dst], num_nodes) / degrees
        values -= (
            np.bincount(partition_ids, values)[partition_ids] / sizes[partition_ids]
        )
    return 2 * partition_ids + (
        2 * _rank_within_groups(partition_ids, values) >= sizes[partition_ids]
    )


def _rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    ranks = np.argsort(np.lexsort((values, groups)))
    return ranks - counts_to_offsets(np.bincount(groups))[groups]


def _count_labels_per_row(labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Count the occurrences of each label in each row."""
    counts = np.zeros((len(labels), num_labels), np.float32)
    np.add.at(counts, (np.arange(len(labels))[:, None], labels), 1)
    return counts


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    eps = np.finfo(float).smallest_subnormal
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), eps)
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return (scaled / norms).astype(np.float32)


def _train(inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator) -> Router:
    router = Router(
        rng.standard_normal((inputs.shape[1], HIDDEN_UNITS), np.float32),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.zeros((HIDDEN_UNITS, targets.shape[1]), np.float32),
        np.zeros(targets.shape[1], np.float32),
    )
    adam = Adam(router.hidden_weights, router.hidden_bias, router.weights, router.bias)
    for step in range(TRAINING_STEPS):
        indices = rng.integers(len(inputs), size=TRAINING_BATCH_SIZE)
        hidden = router.hidden(inputs[indices])
        grad_logits = (
            softmax(hidden @ router.weights + router.bias) - targets[indices]
        ) / TRAINING_BATCH_SIZE
        grad_hidden = grad_logits @ router.weights.T * (hidden > 0)
        lr = 0.02 * (1 - step / TRAINING_STEPS)
        adam.step(
            lr,
            inputs[indices].T @ grad_hidden,
            grad_hidden.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )
    return router
