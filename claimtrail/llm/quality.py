"""Weakly supervised document quality classifier (data programming: Ratner et al., 2016).

Heuristic labelling functions vote on every document. A label model estimates their accuracies from their agreement
across the corpus and converts each document's votes into a probabilistic label. A linear scorer over hashed features
is trained on those labels, so it generalizes to documents on which the labellers abstain or narrowly disagree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from claimtrail.llm.batches import (
    Batches,
    flatten_to_bytes,
    map_batches,
    slice_text_batches,
)
from claimtrail.llm.frames import pack_row
from claimtrail.llm.heuristics import LABELLERS, Features, Labeller, WordProfile
from claimtrail.llm.ragged import lengths_to_bounds
from claimtrail.llm.spelling import NUM_BYTE_PAIRS, SpellingModel, byte_pairs
from claimtrail.llm.weak_labels import (
    LabelModel,
    LinearScorer,
    fit_label_model,
    fit_scorer,
)

# Caps the vote pattern table at 3 ** 12 rows, regardless of corpus size.
_MAX_LABELLERS = 12


def _build_vote_matrix(
    profile: WordProfile, labellers: Sequence[Labeller]
) -> np.ndarray:
    return np.column_stack([labeller.vote(profile) for labeller in labellers])


def _fit_spelling_model(docs: DataFrame) -> SpellingModel:
    """Fit a spelling model on all of `docs`. Counts are pre-aggregated per task, as only 65,536 byte pairs exist."""

    def count_pairs(batches: Batches) -> Iterator[list]:
        counts = np.zeros(NUM_BYTE_PAIRS, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                byte_pairs(*flatten_to_bytes(batch["text"])), minlength=NUM_BYTE_PAIRS
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_batches(docs, count_pairs, "pair long, count long")
        .groupBy("pair")
        .sum("count")
        .toArrow()
    )
    return SpellingModel.from_counts(
        np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), NUM_BYTE_PAIRS)
    )


def _count_vote_patterns(
    docs: DataFrame, labellers: Sequence[Labeller], spelling: SpellingModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns in `docs` and the document count for each."""
    shape = (3,) * len(labellers)

    def encode_patterns(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            yield [
                np.ravel_multi_index(
                    _build_vote_matrix(
                        WordProfile(batch["text"], spelling), labellers
                    ).T
                    + 1,
                    shape,
                )
            ]

    totals = (
        map_batches(docs, encode_patterns, "pattern long")
        .groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    return (
        np.column_stack(np.unravel_index(totals["pattern"].to_numpy(), shape)) - 1,
        totals["count"].to_numpy(),
    )


def _build_training_set(
    sample: DataFrame,
    labellers: Sequence[Labeller],
    spelling: SpellingModel,
    model: LabelModel,
    bits: int,
    max_rows: int,
) -> tuple[Features, np.ndarray]:
    """Collect features and posterior labels for the `max_rows` documents with the lowest sampling key (`lot`)."""

    def featurize_and_label(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            profile = WordProfile(batch["text"], spelling)
            bounds, *flat_arrays = profile.features(bits)
            list_arrays = [
                pa.ListArray.from_arrays(bounds.astype(np.int32), array)
                for array in flat_arrays
            ]
            yield [
                batch["lot"],
                model.posterior(_build_vote_matrix(profile, labellers)),
                *list_arrays,
            ]

    training_df = map_batches(
        sample,
        featurize_and_label,
        "lot double, label double, columns array<int>, values array<float>",
    )
    table = training_df.orderBy("lot").limit(max_rows).toArrow()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    flat_arrays = columns.flatten().to_numpy(), values.flatten().to_numpy()
    return (
        Features(lengths_to_bounds(columns.value_lengths().to_numpy()), *flat_arrays),
        table["label"].to_numpy(),
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. `label_model` holds the estimated accuracy of each labeller."""

    spelling: SpellingModel
    label_model: LabelModel
    scorer: LinearScorer
    feature_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        max_training_rows: int = 8000,
        feature_bits: int = 14,
    ) -> QualityClassifier:
        """Fit the spelling and label models on all of `docs`, then train the scorer on posterior labels.

        The scorer trains on at most `max_training_rows` documents, sampled by a hash of id and text. Each document's
        full text is hashed into at most `2 ** feature_bits` features. If `docs` is empty, the classifier accepts any
        text that contains a word.
        """
        if not 1 <= len(labellers) <= _MAX_LABELLERS:
            raise ValueError(f"there must be from 1 to {_MAX_LABELLERS} labellers")
        sampling_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
        texts = docs.select(col("text").alias("text"), sampling_key.alias("lot"))
        spelling = _fit_spelling_model(texts.select("text"))
        votes, counts = _count_vote_patterns(texts.select("text"), labellers, spelling)
        label_model = fit_label_model(votes, counts)
        sample = texts.filter(
            col("lot") <= max_training_rows / max(int(counts.sum()), 1)
        )
        features, labels = _build_training_set(
            sample, labellers, spelling, label_model, feature_bits, max_training_rows
        )
        scorer = fit_scorer(features, labels, 2**feature_bits, label_model.good_share)
        return cls(spelling, label_model, scorer, feature_bits)

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score` (the probability of good quality) and `kept` (`score >= threshold`) without a shuffle.

        - Null or blank text scores 0. All other text is scored in full, regardless of length.
        - Each row is scored on its text alone, even duplicates and rows with no `doc_id`. Empty input returns no rows.
        - Other columns pass through, except that output columns overwrite input columns of the same name.
        """

        def score_batches(batches: Batches) -> Iterator[list]:
            for batch in slice_text_batches(batches):
                profile = WordProfile(batch["text"], self.spelling)
                scores = self.scorer.probability(profile.features(self.feature_bits))
                yield [*batch.columns, np.where(profile.counts > 0, scores, 0.0)]

        rows = docs.select(
            pack_row(docs, "text", "score", "kept"), col("text").alias("text")
        )
        scored = map_batches(
            rows,
            score_batches,
            StructType([*rows.schema, StructField("score", DoubleType())]),
        )
        return scored.select(
            "row.*", "text", "score", (col("score") >= threshold).alias("kept")
        )
