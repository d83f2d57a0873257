"""The forward-backward algorithm for hidden Markov models, vectorized across sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). The forward variables are normalized every few steps,
which prevents underflow for sequences of any length without approximation.

Sequences too long to batch efficiently are split into segments. Each segment is first reduced to a transfer
matrix, and chaining those matrices gives the exact variables at both of its boundaries (Hassan et al.,
"Temporal Parallelization of Inference in Hidden Markov Models", 2021). Segment length therefore does not
affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import ragged

SEGMENT_LENGTH = 256

# A high initial self-transition probability encourages states to represent languages, topics and styles.
_INITIAL_SELF_TRANSITION_PROB = 0.99
_SYMBOLS_AT_ONCE = 3 << 17
# With fewer sequences per batch, the fixed per-step overhead outweighs the cost of transfer matrices.
_MIN_WIDTH = 64
# This many steps cannot underflow unless a probability is below 1e-30, which no realistic token count produces.
_STEPS_PER_SCALING = 8
_ROWS_IN_CACHE = 1 << 11


class _Segments(NamedTuple):
    """A batch of sequence segments, sorted longest first so that the active ones are always the leading rows.

    Attributes:
        owners: the index of the sequence that each segment belongs to.
        predicted: the distribution of a segment's first state, given the preceding symbols.
        ahead: the scaled probability of the symbols after the segment, given the next state.
    """

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    predicted: np.ndarray
    ahead: np.ndarray


class _Trellis(NamedTuple):
    """Forward pass results for a batch of segments, with one row per symbol in time-major order.

    Attributes:
        steps: the row offsets of each time step.
        finals: the index of each segment's last row.
        emitted: the symbol's emission probability in each state, scaled by the same factor as the step's ``alpha``.
        log10_scales: per segment, the log10 of the total scale factor divided out of its probability.
    """

    steps: list[int]
    finals: np.ndarray
    symbols: np.ndarray
    emitted: np.ndarray
    alpha: np.ndarray
    log10_scales: np.ndarray


@dataclass(frozen=True, eq=False)
class HiddenMarkovModel:
    """An HMM defined by its ``initial``, ``transitions[from, to]`` and ``emissions[symbol, state]`` probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def around(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model for training by randomly perturbing the symbol ``frequencies`` for each state."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (len(frequencies), states)
        )
        emissions = (frequencies[:, None] + 1) * noise
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from :meth:`expected_counts` (the M-step), with one pseudocount spread over each row."""
        states = counts.shape[1]
        (initial,), transitions, emissions = np.split(
            counts + 1 / states, [1, 1 + states]
        )
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        return cls(
            initial / initial.sum(), transitions, emissions / emissions.sum(axis=0)
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Count matrix shape: an initial-state row, a row per source state and per symbol, and a column per state."""
        return 1 + len(self.transitions) + len(self.emissions), len(self.initial)

    def log10_likelihoods(
        self,
        offsets: np.ndarray,
        symbols: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(offsets) - 1)
        for segments in self._segments(offsets, symbols, segment_length):
            trellis = self._forward(segments, symbols)
            log_final_alpha = np.log10(trellis.alpha[trellis.finals].sum(axis=1))
            np.add.at(
                log_likelihoods, segments.owners, trellis.log10_scales + log_final_alpha
            )
        return log_likelihoods

    def expected_counts(
        self,
        offsets: np.ndarray,
        symbols: np.ndarray,
        segment_length: int = SEGMENT_LENGTH,
    ) -> np.ndarray:
        """Run the Baum-Welch E-step over full sequences. The counts are additive across sequences."""
        counts = np.zeros(self.counts_shape)
        for segments in self._segments(offsets, symbols, segment_length):
            self._add_counts(counts, segments, symbols)
        return counts

    def _add_counts(
        self, counts: np.ndarray, segments: _Segments, symbols: np.ndarray
    ) -> None:
        (initial,), transitions, emissions = np.split(
            counts, [1, 1 + len(self.initial)]
        )
        step_offsets, final_rows, observations, backward_messages, posteriors, _ = (
            self._forward(segments, symbols)
        )
        transitions_t = self.transitions.T.copy()

        # A segment's row of `beta` is not updated until the backward pass reaches that segment's last step.
        beta = np.where(segments.is_last[:, None], 1, segments.ahead @ transitions_t)
        norms = (posteriors[final_rows] * beta).sum(axis=1, keepdims=True)
        beta /= norms
        transition_weights = posteriors[final_rows].T @ (
            segments.ahead * ~segments.is_last[:, None] / norms
        )
        next_messages = backward_messages[:0]
        for stop, start in pairwise(reversed(step_offsets)):
            alpha = posteriors[start:stop]
            n_continuing = len(next_messages)
            transition_weights += alpha[:n_continuing].T.dot(next_messages)
            next_messages.dot(transitions_t, out=beta[:n_continuing])
            next_messages = backward_messages[start:stop]
            step_beta = beta[: stop - start]
            next_messages *= step_beta
            alpha *= step_beta

        initial += segments.is_first @ posteriors[: step_offsets[1]]
        transitions += transition_weights * self.transitions
        states = len(initial)
        columns = np.tile(np.arange(states), _ROWS_IN_CACHE)
        for start in range(0, len(observations), _ROWS_IN_CACHE):
            rows = slice(start, start + _ROWS_IN_CACHE)
            row_offsets = np.repeat(observations[rows] * states, states)
            np.add.at(
                emissions.reshape(-1),
                row_offsets + columns[: len(row_offsets)],
                posteriors[rows].reshape(-1),
            )

    def _forward(self, segments: _Segments, symbols: np.ndarray) -> _Trellis:
        n_segments = len(segments.lengths)
        batch_sizes = n_segments - np.cumsum(np.bincount(segments.lengths))[:-1]
        step_offsets = ragged.sizes_to_offsets(batch_sizes)
        observations = symbols.take(
            segments.starts.take(ragged.concat_ranges(0, batch_sizes))
            + ragged.owners(step_offsets)
        ).astype(np.intp)
        emission_probs = self.emissions.take(observations, axis=0)
        # Avoid `empty_like`: the dtype of an unpickled model would trigger the slow path in `np.add.at`.
        alphas = np.empty(emission_probs.shape)
        log10_scales = np.zeros(n_segments)
        predicted = segments.predicted
        ones = np.ones(len(self.initial))
        for step, (start, stop) in enumerate(pairwise(step_offsets.tolist())):
            alpha = np.multiply(
                emission_probs[start:stop],
                predicted[: stop - start],
                out=alphas[start:stop],
            )
            if step % _STEPS_PER_SCALING == 0:
                scales = alpha.dot(ones)
                log10_scales[: len(scales)] += np.log10(scales)
                factors = (1 / scales).repeat(len(ones)).reshape(alpha.shape)
                alpha *= factors
                emission_probs[start:stop] *= factors
            predicted = alpha.dot(self.transitions)
        final_rows = step_offsets[segments.lengths - 1] + np.arange(n_segments)
        return _Trellis(
            step_offsets.tolist(),
            final_rows,
            observations,
            emission_probs,
            alphas,
            log10_scales,
        )

    def _emitted(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission probabilities with one row per state, since NumPy is much faster along long rows."""
        return np.ascontiguousarray(self.emissions.take(symbols, axis=0).T)

    def _segments(
        self, offsets: np.ndarray, symbols: np.ndarray, size: int
    ) -> Iterator[_Segments]:
        """Split long sequences into segments and yield batches of bounded size, regardless of sequence length."""
        sequence_lengths = np.diff(offsets)
        max_unsplit_length = max(
            size, min(len(symbols), _SYMBOLS_AT_ONCE) // _MIN_WIDTH
        )
        sizes = np.where(
            sequence_lengths > max_unsplit_length, size, max_unsplit_length
        )
        segment_counts = -(-sequence_lengths // sizes)
        segment_indices = ragged.concat_ranges(0, segment_counts)
        sequence_ids = ragged.owners(ragged.sizes_to_offsets(segment_counts))
        starts = offsets[sequence_ids] + segment_indices * size
        stops = offsets[sequence_ids + 1]
        lengths = np.minimum(stops - starts, sizes[sequence_ids])
        is_first = segment_indices == 0
        is_last = starts + lengths == stops

        transfers = np.zeros((len(starts), *self.transitions.shape))
        split_rows = np.flatnonzero(~(is_first & is_last))
        for chunk in ragged.chunks(lengths[split_rows], _SYMBOLS_AT_ONCE):
            chunk_rows = split_rows[chunk]
            transfers[chunk_rows] = self._transfers(
                starts[chunk_rows], lengths[chunk_rows], symbols
            )
        fields = (
            sequence_ids,
            starts,
            lengths,
            is_first,
            is_last,
            *self._borders(segment_indices, transfers),
        )

        order = np.argsort(-lengths, kind="stable")
        for chunk in ragged.chunks(lengths[order], _SYMBOLS_AT_ONCE):
            yield _Segments(*(field[order[chunk]] for field in fields))

    def _transfers(
        self, starts: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's transfer matrix, proportional to P(symbols, next state | first state).

        A sequence's last segment is padded with symbols that have emission probability 1 in every state.
        """
        product = np.repeat(np.eye(len(self.initial))[:, :, None], len(starts), axis=2)
        transitions_t = self.transitions.T.copy()
        buffer = np.empty_like(product)
        for step in range(lengths.max()):
            emission_probs = self._emitted(symbols.take(starts + step, mode="clip"))
            emission_probs[:, lengths <= step] = 1
            product *= emission_probs
            product, buffer = np.matmul(transitions_t, product, out=buffer), product
            if step % _STEPS_PER_SCALING == 0:
                product *= 1 / product.sum(axis=(0, 1))
        return product.transpose(2, 0, 1)

    def _borders(
        self, segment_indices: np.ndarray, transfers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the boundary variables ``predicted`` and ``ahead`` with a segment-level forward-backward pass."""
        predicted = np.tile(self.initial, (len(segment_indices), 1))
        backward_messages = np.ones((len(segment_indices), len(self.initial)))
        _, *rows_by_step = np.split(
            np.argsort(segment_indices, kind="stable"),
            np.cumsum(np.bincount(segment_indices))[:-1],
        )
        for rows in rows_by_step:
            forward = np.einsum("ni,nij->nj", predicted[rows - 1], transfers[rows - 1])
            predicted[rows] = forward / forward.sum(axis=1, keepdims=True)
        for rows in reversed(rows_by_step):
            backward = np.einsum("nij,nj->ni", transfers[rows], backward_messages[rows])
            backward_messages[rows - 1] = backward / (backward * predicted[rows]).sum(
                axis=1, keepdims=True
            )
        return predicted, backward_messages
