"""A weakly supervised quality classifier that needs no labelled data.

Labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates their
accuracies from their agreement, and the resulting soft labels train a linear scorer on hashed features.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.labellers import ABSTAIN, BAD, GOOD, LABELLING_FUNCTIONS, TextFeatures
from logwharf.llm.linear import Ftrl, LinearModel, sample_examples, softmax
from logwharf.llm.texts import Columns, TextBatch, apply_text_udf

# A text's votes are encoded as a base-3 integer with one digit per labeller, giving at most 3^9 patterns to count.
_VOTE_PATTERN_SHAPE = (3,) * len(LABELLING_FUNCTIONS)
# Prior pseudo-counts (bad, good, abstain) for junk and good texts. Assuming that labellers are better than chance
# makes the classes identifiable and prevents a spurious split of a corpus without junk.
_PRIOR_ON_JUNK = [2.0, 1.0, 1.0]
_PRIOR_ON_GOOD = [0.1, 2.9, 1.0]


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``shares`` (junk classes first, good last) and likelihoods ``chances[labeller, class, vote]``."""

    shares: np.ndarray
    chances: np.ndarray

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        log_likelihood = np.log(self.chances)[np.arange(votes.shape[1]), :, votes].sum(
            axis=1
        )
        return softmax(np.log(self.shares) + log_likelihood)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the (bad, good) probabilities for each row of votes. Rows with no bad vote are always good."""
        p_good = np.where((votes == BAD).any(axis=1), self.memberships(votes)[:, -1], 1)
        return np.column_stack([1 - p_good, p_good])

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_probs = self.chances[:, :, :ABSTAIN] * self.shares[:, None]
        return (
            joint_probs[:, :-1, BAD].sum(axis=1) + joint_probs[:, -1, GOOD]
        ) / joint_probs.sum(axis=(1, 2))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    junk_kinds: int = 1,
    max_iter: int = 200,
    tolerance: float = 1e-6,
) -> LabelModel:
    """Run expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``.

    Labellers are assumed conditionally independent given the class. With a single junk class, one dominant kind
    would cause the others to be labelled good, so each text's junk class is initialized from its first bad vote.
    """
    one_hot, is_bad = np.eye(3)[votes], votes == BAD
    p_junk = np.minimum(is_bad.sum(axis=1, keepdims=True) / 2, 1)
    posteriors = np.hstack(
        [p_junk * np.eye(junk_kinds)[is_bad.argmax(axis=1) % junk_kinds], 1 - p_junk]
    )
    for _ in range(max_iter):
        weights = posteriors * counts[:, None]
        vote_counts = np.einsum("bc,blv->lcv", weights, one_hot) + (
            [_PRIOR_ON_JUNK] * junk_kinds + [_PRIOR_ON_GOOD]
        )
        class_counts = weights.sum(axis=0) + ([1 / junk_kinds] * junk_kinds + [1])
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        previous = posteriors
        posteriors = model.memberships(votes)
        if np.abs(posteriors - previous).max(initial=0) < tolerance:
            break
    return model


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    scorer: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is good prose, or 0 if it is null or has no words."""
        return apply_text_udf(self._score, "score double", text)["score"]

    def labeller_accuracies(self) -> dict[str, float]:
        return dict(zip(LABELLING_FUNCTIONS, self.label_model.accuracies().tolist()))

    def _score(self, texts: TextBatch) -> Columns:
        text_features = TextFeatures(texts)
        return [
            softmax(self.scorer.margins(text_features.features()))[:, GOOD]
            * text_features.has_words
        ]


def train_quality_model(
    docs: DataFrame, max_rows: int = 6_000, optimizer: Ftrl = Ftrl(l1=0.05)
) -> QualityModel:
    """Train a quality classifier on the unlabelled texts in ``docs``.

    Votes are counted over all non-blank documents, and the scorer is fitted on a sample of at most
    ``max_rows`` of them. Rows are not deduplicated, ids may be null, and other columns are ignored. A model
    trained on empty input scores every non-blank text 0.5.
    """
    non_blank_df = docs.select("doc_id", "text").where(F.col("text").rlike(r"\S"))
    pattern = apply_text_udf(_encode_vote_patterns, "ballot long", "text")["ballot"]
    histogram = (
        non_blank_df.select(pattern.alias("ballot"))
        .groupBy("ballot")
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    counts = histogram["count"].to_numpy()
    label_model = fit_label_model(
        _decode_vote_patterns(histogram["ballot"].to_numpy()),
        counts,
        junk_kinds=len(LABELLING_FUNCTIONS),
    )

    rate = F.lit(min(1.0, max_rows / max(1, int(counts.sum()))))
    rows, patterns = sample_examples(
        non_blank_df.withColumn("label", pattern),
        rate,
        max_rows,
        lambda t: TextFeatures(t).features(),
    )
    targets = label_model.posterior(_decode_vote_patterns(patterns.to_numpy()))
    return QualityModel(
        label_model, optimizer.fit(rows, targets, np.arange(len(targets)))
    )


def _encode_vote_patterns(texts: TextBatch) -> Columns:
    return [np.ravel_multi_index(TextFeatures(texts).votes().T, _VOTE_PATTERN_SHAPE)]


def _decode_vote_patterns(patterns: np.ndarray) -> np.ndarray:
    return np.column_stack(np.unravel_index(patterns, _VOTE_PATTERN_SHAPE))
