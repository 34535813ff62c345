"""A linear-chain conditional random field (CRF) that labels page blocks as main text or boilerplate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemill.llm.fitting import minimise
from tunemill.llm.html_blocks import Block

# Transition scores are indexed by (follows_sibling, previous label, current label).
_TRANSITIONS_SHAPE = (2, 2, 2)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters stored as plain data: feature weights for the main text label, and label transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the most probable labels for a page's blocks using Viterbi decoding. Ties resolve to main text."""
        other_score = main_score = 0.0
        backpointers = []
        for block in blocks:
            from_other, from_main = (
                self.transitions[block.follows_sibling]
                if backpointers
                else ((0, 0), (0, 0))
            )
            to_other = max(
                (other_score + from_other[0], False), (main_score + from_main[0], True)
            )
            to_main = max(
                (other_score + from_other[1], False), (main_score + from_main[1], True)
            )
            other_score = to_other[0]
            main_score = to_main[0] + sum(
                self.weights.get(name, 0.0) for name in block.features
            )
            backpointers.append((to_other[1], to_main[1]))
        label, labels = main_score >= other_score, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(blocks: pa.Table, penalty: float) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``blocks``.

    Rows must be ordered by page, then by ``position`` within the page, and also have ``features``,
    ``follows_sibling`` and ``label`` columns.
    """
    position = blocks["position"].to_numpy()
    sibling, label = (
        blocks[name].to_numpy().astype(int) for name in ("follows_sibling", "label")
    )
    features = blocks["features"].combine_chunks()
    block_ids = pc.list_parent_indices(features).to_numpy()
    names = features.flatten().dictionary_encode()
    feature_ids = names.indices.to_numpy()
    num_features = len(names.dictionary)

    # Group rows by position to vectorise the forward-backward algorithm across pages.
    rows_by_position = np.split(
        np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
    )[1:]
    non_first = np.flatnonzero(position)
    observed = np.zeros(_TRANSITIONS_SHAPE)
    np.add.at(observed, (sibling[non_first], label[non_first - 1], label[non_first]), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[num_features:].reshape(_TRANSITIONS_SHAPE)
        emissions = np.stack(
            [
                np.zeros(len(label)),
                np.bincount(block_ids, params[feature_ids], len(label)),
            ],
            axis=1,
        )
        edges = transitions[sibling] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in rows_by_position:
            forward[rows] = np.logaddexp.reduce(
                forward[rows - 1, :, None] + edges[rows], axis=1
            )
        for rows in reversed(rows_by_position):
            backward[rows - 1] = np.logaddexp.reduce(
                edges[rows] + backward[rows, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)

        main_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        pair_probs = np.exp(
            forward[non_first - 1, :, None]
            + edges[non_first]
            + (backward - log_z[:, None])[non_first, None, :]
        )
        expected = np.stack(
            [
                pair_probs[sibling[non_first] == is_sibling].sum(axis=0)
                for is_sibling in (0, 1)
            ]
        )
        loss = (
            log_z[position == 0].sum()
            - emissions[:, 1] @ label
            - (observed * transitions).sum()
        )
        gradient = np.append(
            np.bincount(feature_ids, (main_probs - label)[block_ids], num_features),
            expected - observed,
        )
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    params = minimise(
        objective, num_features + np.prod(_TRANSITIONS_SHAPE), tolerance=1e-5
    )
    weights = dict(zip(names.dictionary.to_pylist(), params[:num_features].tolist()))
    return ChainModel(
        weights, params[num_features:].reshape(_TRANSITIONS_SHAPE).tolist()
    )
