"""Closed-form deficit round-robin scheduling over token queues.

In every round each queue adds its quantum to its deficit, sends as many whole tokens as the deficit
allows and carries the remainder over. After r rounds a queue has therefore sent floor(r * quantum)
tokens, so any task can compute the deficits at its own starting point without replaying earlier
rounds. The quanta sum to one window; when a queue is exhausted, the others are rescaled to fill it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tastegrid.llm.arrays import counts_to_row_indices, concat_ranges

# Quanta and deficits are fixed-point multiples of 1 / UNIT of a token, so all tasks compute identical results.
UNIT = 1 << 14


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule. Phase p starts at `first_rounds[p]` with accrued `credits[p]` and `quanta[p]`."""

    n_tokens: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def over(
        cls, n_tokens: Sequence[int], weights: Sequence[float], window: int
    ) -> "RoundRobin":
        """Build a schedule that drains queues of the given lengths in proportion to their positive weights."""
        n_tokens = np.array(n_tokens, dtype=np.int64)
        phases = []
        first_round = 0
        credit = np.zeros_like(n_tokens)
        while (is_active := credit < n_tokens * UNIT).any():
            cumulative = np.cumsum(np.where(is_active, weights, 0.0))
            quanta = np.diff(
                np.round(cumulative / cumulative[-1] * window * UNIT), prepend=0
            ).astype(np.int64)
            quanta = np.maximum(quanta, is_active)
            phases.append((first_round, credit, quanta))
            n_rounds = -np.max(
                (credit - n_tokens * UNIT)[is_active] // quanta[is_active]
            )
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        return cls(
            n_tokens, *(np.array([phase[i] for phase in phases]) for i in range(3))
        )

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each of the given rounds."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        credit = (
            self.credits[phase]
            + (rounds - self.first_rounds[phase])[:, None] * self.quanta[phase]
        )
        return np.minimum(credit // UNIT, self.n_tokens)

    def round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each token is sent, given its offset from the head of the queue."""
        required_credit = (token_offsets + 1) * UNIT
        phase = np.searchsorted(self.credits[:, queue], required_credit) - 1
        return (
            self.first_rounds[phase]
            + (required_credit - self.credits[phase, queue] - 1)
            // self.quanta[phase, queue]
        )

    def turn_starts(
        self, queue: int, start: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray:
        """Return the sorted token offsets in [start, end) at which the queue begins a turn, plus `start` itself.

        Pass arrays to query several ranges of the queue at once.
        """
        start, end = np.atleast_1d(start, end)
        quanta = self.quanta[:, queue]
        shortest_turn = max(1, quanta[quanta > 0].min() // UNIT)
        n_probes = (end - start - 1) // shortest_turn + 2
        range_indices = counts_to_row_indices(n_probes)
        probes = np.minimum(
            start[range_indices] + concat_ranges(0, n_probes) * shortest_turn,
            end[range_indices] - 1,
        )
        rounds = self.round_of(queue, probes)
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        credit = (
            self.credits[phase, queue]
            + (rounds - self.first_rounds[phase]) * quanta[phase]
        )
        return np.unique(np.maximum(credit // UNIT, start[range_indices]))

    def places(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within a queue to positions in the interleaved output of all queues."""
        rounds = self.round_of(queue, token_offsets)
        sent_by_earlier = self.sent_before(rounds + 1)[:, :queue]
        sent_by_later = self.sent_before(rounds)[:, queue + 1 :]
        return sent_by_earlier.sum(axis=1) + token_offsets + sent_by_later.sum(axis=1)
