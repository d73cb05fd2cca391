"""Deficit round-robin scheduling of token queues, which any task can evaluate at any position.

In each cycle, every queue is credited with its share of one window and emits as many whole blocks of
``grain`` tokens as its credit covers. Unused credit (the deficit) carries over to the next cycle (Shreedhar
and Varghese, 1995). When a queue is exhausted, its share is redistributed among the remaining queues.

Cumulative credit grows linearly between two such events, so the deficit at any cycle can be computed from a
lookup table with one row per event. Partitions can therefore be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Credit is stored as fixed-point integers at this scale, so results are identical on all machines.
UNITS_PER_TOKEN = 1 << 14

_CYCLES_PER_BATCH = 4096


class MixtureSchedule:
    """A schedule that interleaves queues of ``totals`` tokens into one stream, according to positive ``weights``."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], window: int, grain: int
    ):
        self.grain = grain
        self._totals = np.array(totals, np.int64)
        self._price = grain * UNITS_PER_TOKEN
        required_credit = -(-self._totals // grain) * self._price
        cycle = 0
        credit = np.zeros(len(totals), np.int64)
        phases = []
        while (is_active := credit < required_credit).any():
            active_weights = np.where(is_active, weights, 0.0)
            quanta = np.ceil(
                active_weights / active_weights.sum() * window * UNITS_PER_TOKEN
            ).astype(np.int64)
            phases.append((cycle, credit, quanta))
            n_cycles = (
                -((credit - required_credit)[is_active] // quanta[is_active])
            ).min()
            cycle = cycle + n_cycles
            credit = credit + n_cycles * quanta
        phases.append((cycle, credit, np.zeros_like(credit)))
        self._first_cycle, self._earned, self._quanta = map(np.array, zip(*phases))

    def cycle_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the cycle in which ``queue`` emits the token at each of the zero-based ``token_offsets``."""
        cost = (token_offsets // self.grain + 1) * self._price
        phase = np.searchsorted(self._earned[:, queue], cost) - 1
        return (
            self._first_cycle[phase]
            + (cost - self._earned[phase, queue] - 1) // self._quanta[phase, queue]
        )

    def place_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Map ``token_offsets`` within ``queue`` to positions in the merged stream."""
        cycles = self.cycle_of(queue, token_offsets)
        positions = token_offsets.copy()
        for start in range(0, len(token_offsets), _CYCLES_PER_BATCH):
            batch = slice(start, start + _CYCLES_PER_BATCH)
            positions[batch] += self._sent(slice(0, queue), cycles[batch] + 1)
            positions[batch] += self._sent(slice(queue + 1, None), cycles[batch])
        return positions

    def _sent(self, queues: slice, cycles: np.ndarray) -> np.ndarray:
        """Return the total number of tokens emitted by ``queues`` before each of the ``cycles``."""
        phase = np.searchsorted(self._first_cycle, cycles, side="right") - 1
        elapsed = (cycles - self._first_cycle[phase])[:, None]
        credit = self._earned[phase, queues] + elapsed * self._quanta[phase, queues]
        return np.minimum(credit // self._price * self.grain, self._totals[queues]).sum(
            axis=1
        )
