"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with the tags 0 and 1.

The score of a tag sequence is the sum of the feature weights of all tokens tagged 1, plus the transition weights of
all adjacent tag pairs. Multiple sequences are concatenated into one chain, separated by boundary tokens clamped to 0.
"""

from dataclasses import dataclass

import numpy as np

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

UNLABELLED = -1

# An emission score of this magnitude effectively forces a token's tag.
SATURATION_LOGIT = 40.0


@dataclass(frozen=True)
class Marginals:
    """The marginal probability of tag 1 for each token, and the expected count of each transition over the chain."""

    tagged: np.ndarray
    transitions: np.ndarray


def forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> Marginals:
    """Compute the exact marginals of a chain padded with tag 0 at both ends. ``emissions`` are the scores of tag 1."""
    odds = np.exp(np.clip(emissions, -SATURATION_LOGIT, SATURATION_LOGIT))
    factors = np.exp(transitions)
    left_messages = _forward_messages(odds, factors)
    right_messages = _forward_messages(odds[::-1], factors.T)[::-1]
    forward = np.append(0, odds * left_messages)
    backward = np.append(odds * right_messages, 0)
    normalizers = (
        factors[0, 0]
        + factors[0, 1] * backward
        + (factors[1, 0] + factors[1, 1] * backward) * forward
    )
    counts = [
        [np.sum(left * right / normalizers) for right in (1, backward)]
        for left in (1, forward)
    ]
    marginal_odds = forward[1:] * right_messages
    return Marginals(marginal_odds / (1 + marginal_odds), factors * counts)


def fit(
    chains: list[tuple[np.ndarray, np.ndarray]],
    num_features: int,
    epochs: int = 6,
    learning_rate: float = 1.0,
    l2_penalty: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximum likelihood, using AdaGrad with an L2 penalty.

    Each chain is (feature ids per token, labels). The id ``num_features`` is padding, and ``num_features + 1``
    marks a boundary token. Tokens labelled ``UNLABELLED`` are marginalised out: the gradient is the
    expected feature counts conditioned on the known labels, minus the unconstrained expected counts.
    """
    weights = np.append(np.zeros(num_features + 1), -SATURATION_LOGIT)
    num_positive = sum(np.count_nonzero(labels == 1) for _, labels in chains)
    transitions = np.zeros((2, 2))
    transitions[:, 1] = np.log(
        (num_positive + 1) / (sum(len(labels) for _, labels in chains) + 1000)
    )
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for _ in range(epochs):
        for feature_ids, labels in chains:
            emissions = weights[feature_ids].sum(axis=1)
            unclamped = forward_backward(emissions, transitions)
            clamped = forward_backward(
                np.where(
                    labels == UNLABELLED, emissions, SATURATION_LOGIT * (2 * labels - 1)
                ),
                transitions,
            )
            residuals = np.repeat(
                clamped.tagged - unclamped.tagged, feature_ids.shape[1]
            )
            gradient = (
                np.bincount(feature_ids.ravel(), residuals, len(weights))
                - l2_penalty / len(chains) * weights
            )
            gradient[num_features:] = 0
            _adagrad_step(weights, gradient, weight_accumulator, learning_rate)
            _adagrad_step(
                transitions,
                clamped.transitions - unclamped.transitions,
                transition_accumulator,
                learning_rate,
            )
    return weights[:num_features], transitions


def _adagrad_step(
    params: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    params += learning_rate * gradient / np.sqrt(accumulator)


def _forward_messages(odds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute each token's forward message: the odds of tag 1 given all preceding tokens.

    The recurrence is sequential, but it is a product of 2 x 2 matrices, so it can run as a blocked prefix scan:
    compute all block products in a vectorised pass, scan across the blocks, then fill in the messages within
    each block. A chain of n tokens takes O(sqrt(n)) array operations.
    """
    block_size = max(1, int(np.sqrt(len(odds) / 16)))
    padded = np.append(odds, np.ones(-len(odds) % block_size))
    steps = np.ascontiguousarray(padded.reshape(-1, block_size).T)
    products = np.repeat(np.eye(2)[:, :, None], steps.shape[1], axis=2)
    for step in steps:
        products = factors[0, :, None, None] * products[0] + factors[
            1, :, None, None
        ] * (products[1] * step)
        products /= products[0, 0].copy()

    initial_messages = []
    message = factors[0, 1] / factors[0, 0]
    for m00, m01, m10, m11 in products.reshape(4, -1).T.tolist():
        initial_messages.append(message)
        message = (m10 + m11 * message) / (m00 + m01 * message)

    messages = np.empty_like(steps)
    current = np.array(initial_messages)
    for i, step in enumerate(steps):
        messages[i] = current
        forward = current * step
        current = (factors[0, 1] + factors[1, 1] * forward) / (
            factors[0, 0] + factors[1, 0] * forward
        )
    return messages.T.ravel()[: len(odds)]
