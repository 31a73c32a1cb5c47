"""Maximal scoring segments of a sequence and their statistical significance.

The search follows Ruzzo and Tompa (1999); the statistics follow Karlin and Altschul (1993).
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return all maximal scoring segments in position order, in linear time.

    ``hits`` holds the ``(position, score)`` pairs with a positive score, sorted by position. Every
    other position scores ``background``, which must be negative.
    """
    # Each candidate holds its first and last position, the cumulative score before and after it,
    # and the index of the nearest earlier candidate with a lower starting cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        first, low = position, total + background * (position - prev_position - 1)
        total, prev_position = low + score, position
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= total:
                break
            merge_idx = lower_idx
            first, _, low, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, position, low, total, lower_idx))
    return [Segment(first, last, high - low) for first, last, low, high, _ in stack]


class ExtremeValues(NamedTuple):
    """Null model that expects ``rate * n * exp(-decay * s)`` segments above score s in n positions.

    Under this model, the maximum segment score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, num_positions: int, num_segments: int, total_score: float
    ) -> "ExtremeValues":
        """Fit the model to background sequences, with one pseudo-segment of score 1 as the prior."""
        return cls(
            (num_segments + 1) / (num_positions + 1),
            (num_segments + 1) / (total_score + 1),
        )

    def surprise(self, score: float, num_positions: int) -> float:
        """Return the negative log E-value of ``score`` for a sequence of the given length."""
        return self.decay * score - math.log(self.rate * max(num_positions, 1))

    def p_value(self, score: float, num_positions: int) -> float:
        """Return the probability that any segment reaches ``score`` under the null model."""
        return -math.expm1(-math.exp(-self.surprise(score, num_positions)))

    def joint_surprise(self, scores: Sequence[float], num_positions: int) -> float:
        """Return the combined significance of the segments, or 0 if no E-value is below 1.

        Sums the negative log E-values of the top r segments, choosing the r whose sum is least
        likely. A sum of ``t`` is reached with probability ``exp(-t) t**(r-1) / (r! (r-1)!)``.
        """
        best = total = 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            normalised_score = self.surprise(score, num_positions)
            if normalised_score <= 0:
                break
            total += normalised_score
            log_correction = (
                (r - 1) * math.log(max(total, r)) - math.lgamma(r + 1) - math.lgamma(r)
            )
            best = max(best, total - log_correction)
        return best
