"""Two interpolated Kneser-Ney bigram models, one per class, with a shared lowest order.

Class-specific counts are kept only for bigrams and tokens that clearly distinguish the classes.
The rest are pruned as in revised Kneser pruning (Siivola et al., 2007): their counts are moved to
the next lower order, and ultimately to continuation counts shared by both classes. Rare n-grams
therefore have similar probabilities under both models and add no noise to the comparison.
"""

from dataclasses import dataclass

import numpy as np

DISCOUNT = 0.75


@dataclass(frozen=True)
class BigramModel:
    """``P(token | context) = discounted bigram probability + backoff[context] * lower[token]``.

    ``bigrams`` holds sorted keys, ``context * vocab_size + token``, then an out-of-range sentinel.
    """

    bigrams: np.ndarray
    shares: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        probs = self.backoff[contexts] * self.lower[tokens]
        known_idx = np.flatnonzero(self.backoff[contexts] < 1)
        keys = contexts[known_idx] * len(self.lower) + tokens[known_idx]
        bigram_idx = np.searchsorted(self.bigrams, keys)
        probs[known_idx] += np.where(
            self.bigrams[bigram_idx] == keys, self.shares[bigram_idx], 0
        )
        return probs


def fit_bigram_models(
    token_counts: np.ndarray,
    context_counts: np.ndarray,
    is_distinctive: np.ndarray,
    bigrams: np.ndarray,
    bigram_counts: np.ndarray,
) -> list[BigramModel]:
    """Fit one model per class from count matrices with one row per class.

    The columns count occurrences of each token, of each token as a bigram context, and of each of
    the sorted, unpruned ``bigrams``. Only distinctive tokens keep class-specific counts.
    """
    vocab_size = len(is_distinctive)
    contexts, tokens = np.divmod(bigrams, vocab_size)
    # A retained bigram adds 1 to its token's continuation count; a pruned one adds its full count.
    excess_counts = [
        np.bincount(tokens, np.maximum(row - 1, 0), vocab_size) for row in bigram_counts
    ]
    continuation_counts = token_counts - np.array(excess_counts)
    discounted_counts = np.where(
        is_distinctive, np.maximum(continuation_counts - DISCOUNT, 0), 0
    )
    pooled_counts = (continuation_counts - discounted_counts).sum(axis=0) + 1
    shared_probs = pooled_counts / pooled_counts.sum()

    models = []
    for counts, context_totals, discounted, continuations in zip(
        bigram_counts, context_counts, discounted_counts, continuation_counts
    ):
        unigram_probs = discounted / max(continuations.sum(), 1)
        bigram_probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(
            context_totals[contexts], 1
        )
        models.append(
            BigramModel(
                bigrams=np.append(bigrams, vocab_size * vocab_size),
                shares=np.append(bigram_probs, 0),
                backoff=1 - np.bincount(contexts, bigram_probs, vocab_size),
                lower=unigram_probs + (1 - unigram_probs.sum()) * shared_probs,
            )
        )
    return models
