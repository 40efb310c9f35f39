"""A linear-chain conditional random field (CRF) that tags each word as 'outside' or 'inside' a span.

The score of a tag sequence is the sum of the feature weights of its inside words, plus the transition weight
``stickiness`` for each pair of adjacent inside words. With two tags, all other transition weights are absorbed into
the bias, and the forward and backward messages reduce to scalar odds. Texts are concatenated and processed in batches.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sluicebox.llm.optimize import minimize

# The features of a word are the lower-cased word and its prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6, 7, 8)
_SLOT_BITS = 22
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_LOG_ODDS = 50


class WordFeatures(NamedTuple):
    """Tokenised texts: each word's text index and offsets within that text, and one row of hash slots per feature."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    slots: np.ndarray


class Posterior(NamedTuple):
    inside: np.ndarray
    inside_with_previous: np.ndarray
    log_partition: float


class Tagger:
    """A fitted CRF. Model size is bounded by the number of hash slots, regardless of the training data."""

    def __init__(
        self,
        slots: Sequence[int],
        weights: Sequence[float],
        bias: float,
        transition_weight: float,
    ):
        self.slots = np.asarray(slots, np.int32)
        self.weights = np.asarray(weights, np.float32)
        self.bias = float(bias)
        self.stickiness = float(transition_weight)
        self._table: np.ndarray | None = None

    @classmethod
    def blank(cls) -> "Tagger":
        """Return a tagger that never predicts a span."""
        return cls([], [], -_MAX_LOG_ODDS, 0.0)

    @classmethod
    def fit(
        cls,
        vocabulary: Sequence[str],
        word_ids: np.ndarray,
        tags: np.ndarray,
        text_indices: np.ndarray,
        l2_penalty: float,
        iterations: int,
    ) -> "Tagger":
        """Maximise the L2-regularised log-likelihood of the boolean ``tags``. ``word_ids`` index the vocabulary."""
        if not tags.any():
            return cls.blank()
        lengths = np.array([len(word) for word in vocabulary])
        ends = np.cumsum(lengths)
        slots, features = np.unique(
            _hash_substrings(
                _normalize_code_points("".join(vocabulary)), ends - lengths, ends
            ),
            return_inverse=True,
        )
        has_previous = np.diff(text_indices, prepend=-1) == 0
        num_inside_pairs = np.count_nonzero(tags[:-1] & tags[1:] & has_previous[1:])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, (bias, transition_weight) = params[:-2], params[-2:]
            log_odds = _clip_log_odds(weights[features].sum(axis=0) + bias)[word_ids]
            posterior = forward_backward(log_odds, has_previous, transition_weight)
            residuals = np.bincount(word_ids, posterior.inside - tags, len(vocabulary))
            gradient = np.bincount(
                features.ravel(), np.tile(residuals, len(features)), len(slots)
            )
            gradient = np.append(
                gradient,
                [
                    residuals.sum(),
                    posterior.inside_with_previous.sum() - num_inside_pairs,
                ],
            )
            loss = (
                posterior.log_partition
                - log_odds[tags].sum()
                - _clip_log_odds(transition_weight) * num_inside_pairs
            )
            return (
                loss + l2_penalty / 2 * (params @ params),
                gradient + l2_penalty * params,
            )

        best_params = minimize(
            loss_and_gradient,
            np.append(np.zeros(len(slots)), [np.log(tags.mean()), 0.0]),
            iterations,
        )
        return cls(slots, best_params[:-2], *best_params[-2:])

    def marginals(self, words: WordFeatures) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        if self._table is None:
            self._table = np.zeros(2**_SLOT_BITS, np.float32)
            self._table[self.slots] = self.weights
        log_odds = _clip_log_odds(
            self._table.take(words.slots).sum(axis=0, dtype=float) + self.bias
        )
        return forward_backward(
            log_odds, np.diff(words.owners, prepend=-1) == 0, self.stickiness
        ).inside


def split_words(texts: Sequence[str]) -> WordFeatures:
    """Tokenise texts into runs of letters, marks and digits, and hash the features of each word."""
    code_points = _normalize_code_points(" ".join(texts))
    starts, ends = (
        np.flatnonzero(np.diff(code_points > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    return WordFeatures(
        text_indices,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        _hash_substrings(code_points, starts, ends),
    )


def forward_backward(
    log_odds: np.ndarray, has_previous: np.ndarray, transition_weight: float
) -> Posterior:
    """Compute exact marginals. ``has_previous`` is false for the first word of each text."""
    odds = np.exp(log_odds)
    transition_odds = np.exp(_clip_log_odds(transition_weight))
    forward = _compute_messages(odds, has_previous, transition_odds)
    backward = _compute_messages(
        odds[::-1], np.roll(has_previous, -1)[::-1], transition_odds
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * has_previous
    pair_weight = transition_odds * prev_forward * backward
    return Posterior(
        marginal_odds / (1 + marginal_odds),
        pair_weight / (1 + prev_forward + backward + pair_weight),
        np.log1p(forward).sum(),
    )


def _compute_messages(
    odds: np.ndarray, has_previous: np.ndarray, transition_odds: float
) -> np.ndarray:
    return _solve_recurrence(
        transition_odds * odds * has_previous, odds, has_previous.astype(float)
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + 1) for all t, with initial value 0.

    Two consecutive steps compose into one of the same form, so the odd positions are solved recursively and the even
    positions are derived from them.
    """
    values = b.copy()
    if len(values) > 1:
        (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
            x[1::2] for x in (a, b, c)
        )
        scale = c2 * b1 + 1
        values[1::2] = _solve_recurrence(
            (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
        )
        values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (
            c[2::2] * values[1:-1:2] + 1
        )
    return values


def _clip_log_odds(log_odds):
    return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the lower-cased code points of ``text``, with non-word characters mapped to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    mapping = np.bincount(code_points, minlength=1).astype(np.uint64)
    for code_point in np.flatnonzero(mapping).tolist():
        mapping[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LMN"
            else 0
        )
    return mapping.take(code_points)


def _hash_substrings(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Map each word and its prefixes to slots, using polynomial hashes modulo 2**64 computed from prefix sums."""
    powers = np.cumprod(np.full(len(code_points) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros_like(powers)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    start_sums = prefix_sums.take(starts)
    alignment = powers.take(len(code_points) - starts)
    alignment *= np.uint64(pow(int(powers[-1]), -1, 2**64))
    slots = np.empty((len(STEM_LENGTHS) + 1, len(starts)), np.intp)
    for feature_index, feature_ends in enumerate(
        [ends, *(np.minimum(ends, starts + length) for length in STEM_LENGTHS)]
    ):
        hashes = (prefix_sums.take(feature_ends) - start_sums) * alignment + np.uint64(
            feature_index
        )
        slots[feature_index] = (hashes ^ hashes >> 32) * np.uint64(
            _HASH_BASE
        ) >> 64 - _SLOT_BITS
    return slots
