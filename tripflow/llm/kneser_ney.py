"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

    P(w | v, class) = (count(v w) - D) / count(v)       + backoff(v) * P(w | class)
    P(w | class)    = (continuations(w) - D) / total    + backoff    * P(w)
    P(w)            ~ the residual continuation counts, pooled over both classes

The first term applies only to bigrams and tokens marked as class-specific, and ``backoff`` is the
remaining probability mass. All others are smoothed through the shared counts, so a rare n-gram
does not favour a class merely because it happened to be seen there. A pruned bigram contributes
its full count to the continuation counts, as in Siivola et al., "On Growing and Pruning Kneser-Ney
Smoothed N-Gram Models" (2007).
"""

from __future__ import annotations

import numpy as np
import pandas as pd


class KneserNeyPair:
    """Bigram models for two classes. Token ids start at 0, and count arrays have one row per class.

    ``context_counts`` and ``token_counts`` give how often each token occurs first and second in a
    bigram. ``own_tokens`` is a mask of class-specific tokens. ``bigrams`` holds the class-specific
    bigrams as a row of context ids and a row of token ids, with their counts in ``bigram_counts``.
    """

    def __init__(
        self,
        context_counts: np.ndarray,
        token_counts: np.ndarray,
        own_tokens: np.ndarray,
        bigrams: np.ndarray,
        bigram_counts: np.ndarray,
        discount: float,
    ):
        self.size = len(own_tokens)
        contexts, tokens = bigrams
        self.bigrams = pd.Index(contexts * self.size + tokens)

        continuations = token_counts - self._per_token(
            tokens, np.maximum(bigram_counts - 1, 0)
        )
        discounted_counts = np.maximum(continuations - discount, 0) * own_tokens
        shared_counts = (continuations - discounted_counts).sum(axis=0) + discount
        discounted_unigram = discounted_counts / np.maximum(
            continuations.sum(axis=1, keepdims=True), 1
        )
        unigram = (
            discounted_unigram
            + (1 - discounted_unigram.sum(axis=1, keepdims=True))
            * shared_counts
            / shared_counts.sum()
        )

        discounted_bigram = np.maximum(bigram_counts - discount, 0) / np.maximum(
            context_counts[:, contexts], 1
        )
        backoff = 1 - self._per_token(contexts, discounted_bigram)
        self.log_unigram = np.log(unigram)
        self.log_rest = np.log(backoff)
        self.log_bigram = np.log(
            discounted_bigram + backoff[:, contexts] * unigram[:, tokens]
        )

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return ``log P(token | context, class)``, with one row per class."""
        log_probs = self.log_rest.take(contexts, axis=1) + self.log_unigram.take(
            tokens, axis=1
        )
        bigram_idx = self.bigrams.get_indexer(contexts * self.size + tokens)
        known_positions = np.flatnonzero(bigram_idx >= 0)
        log_probs[:, known_positions] = self.log_bigram[:, bigram_idx[known_positions]]
        return log_probs

    def _per_token(self, tokens: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(tokens, row, self.size) for row in values])
