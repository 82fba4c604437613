"""Segment strings without spaces, such as hostnames, into their most likely words."""

from __future__ import annotations

import math
from collections.abc import Mapping

MAX_WORD_LENGTH = 24

# An out-of-vocabulary word costs as much as a rare word, plus a uniform cost per letter.
_UNKNOWN_COST = 10.0
_LETTER_COST = math.log(26)


class Segmenter:
    """Word segmenter that uses a unigram language model with Viterbi decoding."""

    def __init__(self, counts: Mapping[str, float]):
        total = sum(counts.values())
        self.costs = {word: math.log(total / count) for word, count in counts.items()}

    def split(self, name: str) -> list[str]:
        """Return the minimum-cost segmentation of ``name``, in time linear in its length."""
        # best[i] holds the minimum cost of name[:i] and the start index of its last word.
        best = [(0.0, 0)]
        unknown_candidate = (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(unknown_candidate, (best[-1][0] + _UNKNOWN_COST, end - 1))
            unknown_candidate = (cost + _LETTER_COST, start)
            known_candidates = [
                (best[start][0] + self.costs[word], start)
                for start in range(max(0, end - MAX_WORD_LENGTH), end)
                if (word := name[start:end]) in self.costs
            ]
            best.append(min([unknown_candidate, *known_candidates]))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]
