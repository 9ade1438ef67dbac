"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues, with one round per window."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Queue:
    """A queue of ``tokens`` tokens. ``price`` is the cost per token: its weight plus those of all later queues."""

    name: str | None
    tokens: int
    weight: int
    price: int


def build_queue_schedule(
    queue_specs: Sequence[tuple[str | None, int, int]],
) -> tuple[Queue, ...]:
    """Build queues from (name, tokens, weight) tuples, in the order in which they will be exhausted.

    With this ordering, an exhausted queue's capacity is redistributed among the remaining queues in proportion to
    their weights. Zero-weight queues come last and receive only leftover capacity.
    """
    weighted_specs = (spec for spec in queue_specs if spec[2])
    sorted_specs = sorted(
        weighted_specs,
        key=lambda spec: (Fraction(spec[1], spec[2]), spec[2], repr(spec[0])),
    )
    queues = (
        Queue(*spec, sum(remaining[2] for remaining in sorted_specs[i:]))
        for i, spec in enumerate(sorted_specs)
    )
    return *queues, *(
        Queue(name, tokens, 1, 1) for name, tokens, weight in queue_specs if not weight
    )


class DeficitRoundRobin:
    """Scheduler state (deficits and queue heads) after ``total_sent`` tokens have been sent.

    In each round, a queue is credited with its weighted share of the window's remaining capacity. It sends as many
    whole tokens as its credit covers and carries the remainder, its deficit, over to the next window. Credit uses
    integer arithmetic, so the deficits after any number of windows take one division per queue to compute. A partition
    can therefore start from exactly the deficits that the previous one ends with, without waiting for it.

    If ``total_sent`` is an array, one window is filled per element, and each per-queue value is an array.
    """

    def __init__(
        self, queues: Sequence[Queue], total_sent: int | np.ndarray = 0
    ) -> None:
        self._queues = queues
        self._shape = np.shape(total_sent)
        self.sent = [0] * len(queues)
        self.deficits = [0] * len(queues)
        self.fill(total_sent)

    def fill(self, capacity: int | np.ndarray) -> list[np.ndarray]:
        """Run one round and return each queue's token count. These sum to ``capacity`` unless all are exhausted."""
        capacity = np.full(self._shape, capacity, np.int64)
        allocations = []
        for i, queue in enumerate(self._queues):
            quota = _exact_mul_add_div(
                capacity, queue.weight, self.deficits[i], queue.price
            )
            # Both products may overflow int64, but their difference is still exact.
            self.deficits[i] = (
                self.deficits[i] + capacity * queue.weight - quota * queue.price
            )
            tokens = np.minimum(quota, queue.tokens - self.sent[i])
            allocations.append(tokens)
            self.sent[i] = self.sent[i] + tokens
            capacity = capacity - tokens
        return allocations


def compute_send_times(
    queues: Sequence[Queue], queue_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """For each token, identified by queue and position, return the smallest ``total_sent`` at which it is sent."""
    send_times = positions + 1
    for i, queue in reversed(list(enumerate(queues))):
        in_queue = queue_indices == i
        in_later_queue = queue_indices > i
        send_times[in_queue] = _exact_mul_add_div(
            send_times[in_queue], queue.price, queue.weight - 1, queue.weight
        )
        sent_before = queue.tokens
        if later_weight := queue.price - queue.weight:
            # Cap the count at the point where this queue is exhausted, so that its share fits in 64 bits.
            sent_by_later_queues = np.minimum(
                send_times[in_later_queue] - 1,
                -(-queue.tokens * later_weight // queue.weight),
            )
            sent_before = np.minimum(
                _exact_mul_add_div(sent_by_later_queues, queue.weight, 0, later_weight),
                queue.tokens,
            )
        send_times[in_later_queue] += sent_before
    return send_times


class NestedRoundRobin:
    """Hierarchical deficit round-robin over any number of sources that share a queue, weighted by token count.

    The sources are the leaves of a binary tree. Each node splits its allocation between its two children in proportion
    to their token counts, with a deficit of at most half a token. A source's schedule therefore depends only on its
    own path: its row in ``subtotals`` (the token count under each node from root to leaf) and its index in ``leaves``
    (whose bits select the left or right child). A path of equal subtotals represents a source with a dedicated queue.
    """

    def __init__(self, leaves: np.ndarray, subtotals: np.ndarray) -> None:
        self._leaves, self._subtotals = leaves, subtotals
        self._depth = subtotals.shape[1] - 1

    def sent(self, rows: np.ndarray, total_sent: np.ndarray) -> np.ndarray:
        """Return the number of tokens each row's source has sent once its queue has sent ``total_sent``."""
        for level in range(self._depth):
            weight, price, credit = self._terms(rows, level)
            total_sent = _exact_mul_add_div(total_sent, weight, credit, price)
        return total_sent

    def sent_ahead(self, rows: np.ndarray, total_sent: np.ndarray) -> np.ndarray:
        """Like :meth:`sent`, but summed over all sources to the left of each row's leaf."""
        left_sent = np.zeros_like(total_sent)
        for level in range(self._depth):
            weight, price, credit = self._terms(rows, level)
            child_sent = _exact_mul_add_div(total_sent, weight, credit, price)
            left_sent += self._is_right(rows, level) * (total_sent - child_sent)
            total_sent = child_sent
        return left_sent

    def places(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map token positions within each row's source to positions within the queue."""
        send_times = positions + 1
        for level in reversed(range(self._depth)):
            weight, price, credit = self._terms(rows, level)
            send_times = _exact_mul_add_div(
                send_times, price, weight - 1 - credit, weight
            )
        return send_times - 1

    def _terms(
        self, rows: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a child's weight, price and initial credit.

        Sibling credits sum to ``price - 1``, so no token is lost to rounding.
        """
        price = self._subtotals[rows, level]
        return (
            self._subtotals[rows, level + 1],
            price,
            (price - self._is_right(rows, level)) // 2,
        )

    def _is_right(self, rows: np.ndarray, level: int) -> np.ndarray:
        return self._leaves[rows] >> (self._depth - 1 - level) & 1


def _exact_mul_add_div(
    values: np.ndarray, factors: np.ndarray, addends: np.ndarray, divisors: np.ndarray
) -> np.ndarray:
    """Compute ``(values * factors + addends) // divisors`` exactly, even if the product overflows 64 bits."""
    approx_quotient = (values / divisors * factors).astype(np.int64)
    # Both products wrap modulo 2**64 and their true difference is small, so the overflow cancels out.
    return (
        approx_quotient
        + (values * factors - approx_quotient * divisors + addends) // divisors
    )
