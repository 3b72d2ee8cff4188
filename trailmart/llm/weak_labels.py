"""Weak supervision: infer token labels from document-level labels.

A feature's evidence is the log-likelihood ratio of its occurrences under two hypotheses: it indicates toxicity, or it
is distributed across texts at random. Features with conclusive evidence are selected first. More are then added
greedily to cover toxic texts that contain no selected feature yet.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trailmart.llm.batches import find_run_bounds
from trailmart.llm.word_features import TokenFeatures

# Assumed fraction of a toxic feature's occurrences in clean texts. Scaled down if less than half the sample is clean.
_BENIGN_USAGE_RATE = 0.05

# Odds of about a million to one, since a sample has up to a million features that could look toxic by chance.
_CONCLUSIVE_EVIDENCE = 14

# About one in twenty toxic texts contains no toxic word, so each covered text adds about log(20) of evidence.
_EVIDENCE_PER_EXPLAINED_TEXT = 3

_MAX_OCCURRENCES_PER_TEXT = 5


class _FeatureStats(NamedTuple):
    """Per-feature document frequency and context count (distinct left or right neighbours, whichever is fewer)."""

    texts: np.ndarray
    contexts: np.ndarray

    @property
    def sightings(self) -> np.ndarray:
        """Effective occurrence count. Each context counts once, as does the first text, where any word may repeat."""
        return np.minimum(
            self.contexts,
            np.maximum(self.texts, _MAX_OCCURRENCES_PER_TEXT * (self.texts - 1)),
        )


def label_toxic_tokens(tokens: TokenFeatures, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that make their texts toxic; all false if there is no clean text to compare with.

    A benign word that only co-occurs with toxic ones, as in duplicates of a toxic text, has few contexts and covers
    no new texts. An insult that always appears with other insults covers no new texts either, but has many contexts.
    """
    in_toxic_text = is_toxic[tokens.text]
    if in_toxic_text.all():
        return np.zeros_like(in_toxic_text)
    text_ids, feature_ids = _distinct_pairs(
        tokens.text[in_toxic_text], tokens.features[:, in_toxic_text]
    )
    candidates = feature_ids[find_run_bounds(feature_ids)[:-1]]
    toxic_stats, clean_stats = (
        _compute_feature_stats(tokens, mask, candidates)
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    base_rate = _baseline_toxic_rate(tokens, is_toxic)
    clean_counts = np.maximum(clean_stats.sightings, clean_stats.texts)
    benign_rate = _BENIGN_USAGE_RATE * min(1, 2 * (1 - base_rate))
    evidence = toxic_stats.sightings * np.log(
        (1 - benign_rate) / base_rate
    ) + clean_counts * np.log(benign_rate / (1 - base_rate))

    is_eligible = np.repeat(
        (evidence > 0) & (toxic_stats.contexts > 1), toxic_stats.texts
    )
    selected = candidates[
        _select_covering_features(
            text_ids[is_eligible],
            candidates.searchsorted(feature_ids[is_eligible]),
            evidence,
            toxic_stats.contexts,
        )
    ]
    return in_toxic_text & np.any(
        [np.isin(features, selected, kind="sort") for features in tokens.features],
        axis=0,
    )


def _select_covering_features(
    text_ids: np.ndarray,
    candidate_indices: np.ndarray,
    evidence: np.ndarray,
    context_counts: np.ndarray,
) -> np.ndarray:
    """Return a mask of the candidates selected by greedy set cover, given (toxic text, candidate feature) pairs."""
    is_selected = evidence >= _CONCLUSIVE_EVIDENCE
    while len(candidate_indices):
        is_uncovered = ~np.isin(text_ids, text_ids[is_selected[candidate_indices]])
        text_ids = text_ids[is_uncovered]
        candidate_indices = candidate_indices[is_uncovered]
        coverage = np.minimum(
            np.bincount(candidate_indices, minlength=len(evidence)), context_counts
        )
        scores = np.where(
            is_selected, 0, evidence + _EVIDENCE_PER_EXPLAINED_TEXT * coverage
        )
        if scores.max() < _CONCLUSIVE_EVIDENCE:
            break
        is_selected[scores.argmax()] = True
    return is_selected


def _baseline_toxic_rate(tokens: TokenFeatures, is_toxic: np.ndarray) -> float:
    """Estimate the share of a benign word's occurrences in toxic texts, weighting texts by distinct word count."""
    text_ids, _ = _distinct_pairs(tokens.text, tokens.features[:1])
    return (is_toxic[text_ids].sum() + 1) / (len(text_ids) + 2)


def _compute_feature_stats(
    tokens: TokenFeatures, mask: np.ndarray, candidates: np.ndarray
) -> _FeatureStats:
    def count_distinct(keys: np.ndarray) -> np.ndarray:
        _, features = _distinct_pairs(keys[mask], tokens.features[:, mask])
        return np.searchsorted(features, candidates, "right") - np.searchsorted(
            features, candidates
        )

    neighbour_counts = (
        count_distinct(np.roll(tokens.features[0], shift)) for shift in (1, -1)
    )
    return _FeatureStats(count_distinct(tokens.text), np.minimum(*neighbour_counts))


def _distinct_pairs(
    keys: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (key, feature) pairs sorted by feature, given one key per token."""
    pairs = features.astype(np.int64, order="C")
    pairs <<= 32
    pairs |= keys
    pairs = pairs.ravel()
    pairs.sort()
    pairs = pairs[find_run_bounds(pairs)[:-1]]
    return pairs.astype(np.int32), (pairs >> 32).astype(np.int32)
