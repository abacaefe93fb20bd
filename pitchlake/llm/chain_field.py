"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from typing import Self

import numpy as np

from pitchlake.llm.arrays import RaggedArray, concat_ranges

UNKNOWN_LABEL = -1

# Split longer sequences into chunks of this length so training can be vectorized across them.
_TRAINING_CHAIN_LENGTH = 16
_LOG_ZERO = -1e9


class LinearChainCRF:
    """Binary CRF with emission ``weights`` for label 1; ``transitions[a, b]`` scores b after a."""

    def __init__(self, weights: np.ndarray, transitions: np.ndarray):
        self.weights = weights
        self.transitions = transitions

    @classmethod
    def fit(
        cls,
        features: RaggedArray,
        labels: np.ndarray,
        num_steps: int = 80,
        l2_penalty: float = 1e-4,
    ) -> Self:
        """Fit the model with AdaGrad, maximizing the likelihood of the known ``labels``.

        Items marked ``UNKNOWN_LABEL`` are marginalized out (Tsuboi et al., 2008): the gradient is
        the feature expectation over paths matching the known labels minus that over all paths.
        """
        positions = concat_ranges(0, features.lengths) % _TRAINING_CHAIN_LENGTH
        indices_by_position = [
            np.flatnonzero(positions == pos) for pos in range(1, _TRAINING_CHAIN_LENGTH)
        ]
        label_mask = np.where(labels[:, None] == [1, 0], _LOG_ZERO, 0.0)
        parameters = np.zeros(features.values.shape[1] + 4)
        squared_grad_sum = 1e-8
        for _ in range(num_steps):
            model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
            emissions = np.outer(features.values @ model.weights, [0, 1])
            constrained, unconstrained = (
                model._expectations(
                    features.values, emissions + constraint, indices_by_position
                )
                for constraint in (label_mask, 0)
            )
            gradient = (constrained - unconstrained) / max(
                len(labels), 1
            ) - l2_penalty * parameters
            squared_grad_sum = squared_grad_sum + gradient**2
            parameters = parameters + gradient / np.sqrt(squared_grad_sum)
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def decode(self, features: RaggedArray) -> np.ndarray:
        """Predict a boolean label per item by Viterbi decoding each sequence. Ties favor True."""
        emissions = RaggedArray(
            (features.values * self.weights).sum(axis=1), features.offsets
        )
        transitions = self.transitions.tolist()
        paths = (
            _viterbi(sequence.tolist(), transitions)
            for sequence in emissions
            if len(sequence)
        )
        return np.array([label for path in paths for label in path], bool)

    def _expectations(
        self,
        features: np.ndarray,
        emissions: np.ndarray,
        indices_by_position: list[np.ndarray],
    ) -> np.ndarray:
        """Compute expected label-1 feature sums and transition counts using forward-backward."""
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        transition_counts = np.zeros(4)
        for indices in indices_by_position:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(indices_by_position):
            path_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
            transition_counts += _softmax(
                (forward[indices - 1, :, None] + path_scores).reshape(-1, 4)
            ).sum(axis=0)
        return np.append(
            _softmax(forward + backward)[:, 1] @ features, transition_counts
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _viterbi(emissions: list[float], transitions: list[list[float]]) -> list[bool]:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    score_0 = 0.0
    score_1 = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        scores_to_0 = (score_0 + trans_00, score_1 + trans_10)
        scores_to_1 = (score_0 + trans_01, score_1 + trans_11)
        backpointers.append(
            (scores_to_0[1] >= scores_to_0[0], scores_to_1[1] >= scores_to_1[0])
        )
        score_0 = max(scores_to_0)
        score_1 = max(scores_to_1) + emission
    path = [score_1 >= score_0]
    for prev_labels in reversed(backpointers):
        path.append(prev_labels[path[-1]])
    return path[::-1]
