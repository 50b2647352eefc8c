"""Log-space forward-backward algorithm over subword segmentations, for texts of any length."""

from typing import NamedTuple

import numpy as np

from reelmart.llm.batches import find_run_starts


class Lattice(NamedTuple):
    """A segmentation lattice over bytes, where edge i is ``pieces[i]`` from ``starts[i]`` to ``ends[i]``.

    Every single byte is also a piece. A *cut* is a position that no edge spans, so every path passes
    through it. The segments between cuts are independent and are computed in one vectorized pass.
    """

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    is_cut: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> "Lattice":
        size = ends.max() + 1
        start_counts, end_counts = (
            np.bincount(positions, minlength=size) for positions in (starts + 1, ends)
        )
        return cls(starts, ends, pieces, np.cumsum(start_counts - end_counts) == 0)

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute forward log probabilities per position and column, starting from the previous cut."""
        positions = np.arange(len(self.is_cut))
        depths = self.ends - np.maximum.accumulate(positions * self.is_cut)[self.starts]
        order = np.lexsort((self.ends, depths))
        # Position 0 always has log probability 0, so use it as the source of edges that start at a cut.
        sources = np.where(self.is_cut[self.starts], 0, self.starts)[order]
        ends = self.ends[order]
        pieces = self.pieces[order]
        group_offsets = np.append(find_run_starts(ends), len(order))
        level_offsets = np.append(
            find_run_starts(depths[order[group_offsets[:-1]]]), len(group_offsets) - 1
        ).tolist()
        log_alpha = np.zeros((len(positions), log_probabilities.shape[1]))
        for low, high in zip(level_offsets, level_offsets[1:]):
            group_starts = group_offsets[low:high]
            edges = slice(group_offsets[low], group_offsets[high])
            path_scores = log_alpha[sources[edges]] + log_probabilities[pieces[edges]]
            log_alpha[ends[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - group_starts[0]
            )
        return log_alpha

    def totals(self, log_probabilities: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log probability of each span between consecutive ``offsets``, which must be cuts."""
        segment_scores = self.forward(log_probabilities) * self.is_cut[:, None]
        return np.add.reduceat(segment_scores[1:], offsets[:-1])

    def posteriors(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge, using the forward-backward algorithm."""
        last_position = len(self.is_cut) - 1
        column = log_probabilities[:, None]
        reversed_lattice = Lattice(
            last_position - self.ends,
            last_position - self.starts,
            self.pieces,
            self.is_cut[::-1],
        )
        log_alpha = self.forward(column)[:, 0]
        log_beta = reversed_lattice.forward(column)[::-1, 0]
        cuts = np.flatnonzero(self.is_cut)
        log_normalizer = log_alpha[cuts[np.searchsorted(cuts, self.ends)]]
        log_alpha[cuts] = log_beta[cuts] = 0
        edge_scores = (
            log_alpha[self.starts]
            + log_probabilities[self.pieces]
            + log_beta[self.ends]
        )
        return np.exp(edge_scores - log_normalizer)
