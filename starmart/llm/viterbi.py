"""Viterbi decoding with a constant penalty for every label transition."""

from __future__ import annotations

import numpy as np

from starmart.llm.ragged import lengths_to_offsets

CHUNK_LENGTH = 256


def viterbi_decode(
    scores: np.ndarray,
    codes: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    stretch: int = CHUNK_LENGTH,
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``penalty`` per label transition.

    ``codes`` holds the concatenated sequences, and an element's emission score is ``scores[code, label]``. They are
    decoded as one long sequence, with zero transition cost at the start of each original sequence.
    """
    transition_costs = np.full(len(codes) + 1, penalty, scores.dtype)
    transition_costs[lengths_to_offsets(lengths)] = 0
    path_costs = _forward(
        np.ascontiguousarray(scores.T), codes, transition_costs[:-1], stretch
    )

    # Backpointers: for each label and position, where the best path ending there last switched to that label.
    backpointers = np.zeros(path_costs.shape, np.int32)
    backpointers[:, 1:] = (path_costs[:, :-1] >= transition_costs[1:-1]) * np.arange(
        1, len(codes), dtype=np.int32
    )
    np.maximum.accumulate(backpointers, axis=1, out=backpointers)

    labels = np.empty(len(codes), np.int64)
    end = len(codes)
    while end:
        label = path_costs[:, end - 1].argmin()
        start = backpointers[label, end - 1]
        labels[start:end], end = label, start
    return labels


def _forward(
    emissions: np.ndarray, codes: np.ndarray, transition_costs: np.ndarray, stretch: int
) -> np.ndarray:
    """Compute the cost of the best path ending at each label and position, relative to the best label there.

    Chunks of length ``stretch`` are processed in parallel, each from a guessed initial state. Chunks with a wrong
    guess are recomputed until convergence, so the result is exact. A label that trails by more than the penalty
    no longer depends on its history, so two passes are nearly always enough.
    """
    padding = (0, -len(codes) % stretch)
    step_codes, step_costs = (
        np.pad(values, padding).reshape(-1, stretch).T
        for values in (codes, transition_costs)
    )
    initial_states = np.zeros((len(emissions), step_codes.shape[1]), emissions.dtype)
    path_costs = np.empty((stretch, *initial_states.shape), emissions.dtype)
    pending = np.arange(initial_states.shape[1])
    while len(pending):
        state = initial_states[:, pending]
        for step in range(stretch):
            state = np.minimum(state, step_costs[step, pending]) - emissions.take(
                step_codes[step, pending], axis=1
            )
            state -= state.min(axis=0)
            path_costs[step][:, pending] = state
        final_states = path_costs[-1, :, :-1]
        pending = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return path_costs.transpose(1, 2, 0).reshape(len(emissions), -1)[:, : len(codes)]
