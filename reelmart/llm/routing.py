"""Cross-polytope locality-sensitive hashing (LSH) for bucketing similar vectors.

In each *band*, a vector is bucketed by the random directions with which it has the largest inner
product (Andoni et al., 2015). Real embeddings often share a dominant direction, which skews them
towards the buckets near it. Vectors are therefore mean-centred before hashing when a sample shows
that this reduces the number of comparisons.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

MAX_BAND_BITS = 32

_TARGET_BUCKET_SIZE = 128
_MAX_BANDS = 4096
# Add up to this many bits per band, until the candidates per vector are few in absolute terms or
# as a fraction of all vectors.
_MAX_WIDENING = 3
_FEW_PARTNERS = 4096
_FEW_PAIRS = 0.25
# Cost of one additional copy of a vector, measured in comparisons.
_REPLICATION_COST = 64
_CENTRING_THRESHOLD = 0.8
# Wider bands concatenate several hashes, each with 2^(bits - 1) directions and their negations.
_BITS_PER_HASH = 10
_PROJECTIONS_PER_BATCH = 1 << 22
_TRIALS = 8192
_TRIAL_BANDS = 8


@dataclass(frozen=True)
class Routing:
    """``n_bands`` independent LSH bands, each hashing unit vectors into 2^``band_bits`` buckets."""

    band_bits: int
    n_bands: int
    seed: int
    #: Subtracted from vectors of the same dimension before hashing.
    centre: np.ndarray | None = None

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        sample: np.ndarray,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> "Routing":
        """Choose the cheaper routing that meets ``miss_rate`` for pairs at cosine ``threshold``.

        Without centring, the bound holds for every pair. With centring, it holds at the median
        distance of ``sample`` from the centre; closer vectors have a somewhat higher miss rate.
        """
        min_bits = min(
            max(n_vectors // _TARGET_BUCKET_SIZE, 1).bit_length(), MAX_BAND_BITS
        )
        uncentred = cls(
            min_bits, _min_bands_for_miss_rate(min_bits, threshold, miss_rate), seed
        )
        if uncentred.n_bands > _MAX_BANDS:
            raise ValueError(
                f"Pairs at a cosine of {threshold} cannot be told from the others"
            )
        if len(sample) < _TARGET_BUCKET_SIZE:
            return uncentred

        def plan_with_cost(
            cosine: float, centre: np.ndarray | None
        ) -> tuple[float, Routing]:
            for bits in range(
                min_bits, min(min_bits + _MAX_WIDENING, MAX_BAND_BITS) + 1
            ):
                n_bands = _min_bands_for_miss_rate(
                    bits, min(cosine, threshold), miss_rate
                )
                if n_bands > _MAX_BANDS:
                    return math.inf, uncentred
                routing = cls(bits, n_bands, seed, centre)
                n_candidates = routing.pair_share(sample) * n_vectors
                if n_candidates <= max(_FEW_PARTNERS, _FEW_PAIRS * n_vectors):
                    break
            return n_bands * _REPLICATION_COST + n_candidates, routing

        # Centring preserves distances, but widens the angle between residuals of equal norm.
        mean = sample.mean(axis=0)
        spread = max(
            np.median(np.square(sample - mean).sum(axis=1)), 1 - threshold, 1e-12
        )
        uncentred_cost, uncentred = plan_with_cost(threshold, None)
        centred_cost, centred = plan_with_cost(1 - (1 - threshold) / spread, mean)
        return (
            centred
            if centred_cost < _CENTRING_THRESHOLD * uncentred_cost
            else uncentred
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each band."""
        dimension = vectors.shape[1]
        if self.centre is not None and len(self.centre) == dimension:
            vectors = vectors - self.centre
        buckets = np.zeros((len(vectors), self.n_bands), np.int64)
        for hash_index, bits in enumerate(_hash_sizes(self.band_bits)):
            directions = _random_directions(
                self.seed, hash_index, self.n_bands << (bits - 1), dimension
            )
            batch_size = max(_PROJECTIONS_PER_BATCH // len(directions), 1)
            for start in range(0, len(vectors), batch_size):
                rows = slice(start, start + batch_size)
                projections = vectors[rows].astype(np.float32) @ directions.T
                band_projections = projections.reshape(
                    len(projections), self.n_bands, -1
                )
                buckets[rows] = buckets[rows] << bits | _nearest_direction(
                    band_projections
                )
        return buckets

    def pair_share(self, vectors: np.ndarray) -> float:
        """Estimate the ratio of colliding pairs, summed over all bands, to all possible pairs."""
        trial_routing = replace(self, n_bands=min(self.n_bands, _TRIAL_BANDS))
        bucket_sizes = (
            np.unique(band, return_counts=True)[1]
            for band in trial_routing.buckets(vectors).T
        )
        collisions = sum(int((size * (size - 1)).sum()) for size in bucket_sizes)
        return (
            collisions
            / (len(vectors) * (len(vectors) - 1))
            * self.n_bands
            / trial_routing.n_bands
        )


def _hash_sizes(band_bits: int) -> list[int]:
    n_full_hashes, remainder = divmod(band_bits, _BITS_PER_HASH)
    return [_BITS_PER_HASH] * n_full_hashes + [remainder] * bool(remainder)


@lru_cache(maxsize=4)
def _random_directions(
    seed: int, number: int, count: int, dimension: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, dimension, number + 1])
    return rng.standard_normal((count, dimension), np.float32)


def _nearest_direction(projections: np.ndarray) -> np.ndarray:
    """Return the index of the signed direction with the largest inner product."""
    axis = np.abs(projections).argmax(axis=-1)
    return 2 * axis + (np.take_along_axis(projections, axis[..., None], -1)[..., 0] < 0)


def _min_bands_for_miss_rate(band_bits: int, cosine: float, miss_rate: float) -> int:
    """Return the minimum band count that misses at most ``miss_rate`` of pairs at ``cosine``."""
    collision_prob = math.prod(
        _estimate_collision_probability(bits, cosine) for bits in _hash_sizes(band_bits)
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-max(collision_prob, 1e-9)))
    )


@lru_cache(maxsize=256)
def _estimate_collision_probability(bits: int, cosine: float) -> float:
    """Return one hash's simulated collision rate at ``cosine``, minus two standard errors."""
    left, noise = _random_directions(0, -1, 2 * _TRIALS, 1 << (bits - 1)).reshape(
        2, _TRIALS, -1
    )
    right = np.float32(cosine) * left + np.float32(math.sqrt(1 - cosine**2)) * noise
    collision_rate = float(
        np.mean(_nearest_direction(left) == _nearest_direction(right))
    )
    return max(
        collision_rate - 2 * math.sqrt(collision_rate * (1 - collision_rate) / _TRIALS),
        0,
    )
