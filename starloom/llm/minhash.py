"""MinHash signatures and a sequential Bayesian test for comparing them.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012), applied to one byte of each hash (Li and König, 2010).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

SIGNATURE_LENGTH = 256
_BATCH_SIZE = 32


def compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return a MinHash matrix with one row per hash function and one column per segment of ``shingles``."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    minhashes = np.empty((n_hashes, len(starts)), np.uint32)
    for hash_idx in range(n_hashes):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", hash_idx) | 1), out=permuted
        )
        np.minimum.reduceat(permuted, starts, out=minhashes[hash_idx])
    return minhashes


def binomial_lower_bound(n_trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= ``alpha``, where X ~ Binomial(``n_trials``, ``success_prob``)."""
    if success_prob >= 1:
        return n_trials

    def pmf(k: int) -> float:
        log_comb = math.log(math.comb(n_trials, k))
        return math.exp(
            log_comb
            + k * math.log(success_prob)
            + (n_trials - k) * math.log1p(-success_prob)
        )

    cdf = accumulate(map(pmf, range(n_trials + 1)))
    return next(k for k, cumulative_prob in enumerate(cdf) if cumulative_prob > alpha)


@dataclass(frozen=True)
class SignatureTest:
    """LSH banding and sequential pruning with a bounded false negative rate for pairs at the threshold.

    Half of the error budget goes to banding, using the longest bands it allows. The rest is split across the pruning
    rounds, one per batch of hashes. A pair is pruned in the first round where its match count is below ``least_matches``.
    """

    bands: int
    band_length: int
    least_matches: tuple[int, ...]

    @classmethod
    def design(cls, threshold: float, miss_probability: float) -> "SignatureTest":
        for band_length in range(16, 0, -1):
            band_counts = range(1, SIGNATURE_LENGTH // band_length + 1)
            n_bands = next(
                (
                    n
                    for n in band_counts
                    if (1 - threshold**band_length) ** n <= miss_probability / 2
                ),
                None,
            )
            if n_bands:
                return cls(
                    n_bands,
                    band_length,
                    cls._posterior_bounds(threshold, miss_probability / 2),
                )
        raise ValueError(
            f"Signatures are too short for a threshold of {threshold} at this miss probability."
        )

    @staticmethod
    def _posterior_bounds(threshold: float, error_budget: float) -> tuple[int, ...]:
        """Return the minimum match count for each pruning round.

        After m matches in n bytes, a uniform prior on the match rate gives the posterior Beta(m + 1, n - m + 1). Its
        mass above ``match_rate``, the rate at the threshold, equals the binomial tail P(B(n + 1, match_rate) <= m).
        Pruning when that mass is below (1 - match_rate) times a round's error budget keeps the false negative rate
        for a pair at the threshold within that budget.
        """
        match_rate = threshold + (1 - threshold) / 256
        sample_sizes = range(_BATCH_SIZE, SIGNATURE_LENGTH + 1, _BATCH_SIZE)
        return tuple(
            min(
                n,
                binomial_lower_bound(
                    n + 1,
                    match_rate,
                    (1 - match_rate) * error_budget / len(sample_sizes),
                ),
            )
            for n in sample_sizes
        )

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return an LSH key per document and band, given one row of hashes per document. Keys differ across bands."""
        keys = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), (len(hashes), 1))
        for position in range(self.band_length):
            keys = (
                keys * np.uint64(0x9E3779B97F4A7C15)
                + hashes[:, position * self.bands : (position + 1) * self.bands]
            )
        return keys.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose similarity to ``row`` may still meet the threshold after all pruning rounds."""
        matches = np.zeros(len(candidates), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = signatures[
                :, batch_idx * _BATCH_SIZE : (batch_idx + 1) * _BATCH_SIZE
            ]
            matches += (batch[candidates] == batch[row]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates


def signature_bytes(hashes: np.ndarray) -> np.ndarray:
    """Reduce each hash to one well-mixed byte."""
    return ((hashes * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
