"""Language identification: sparse logistic regression on TF-IDF character n-grams, with calibrated scores."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.linear import (
    FEATURES,
    Ftrl,
    LinearModel,
    SparseRows,
    count_features,
    sample_examples,
    softmax,
)
from logwharf.llm.segments import segment_ids
from logwharf.llm.texts import (
    CharacterTable,
    Columns,
    TextBatch,
    map_texts,
    apply_text_udf,
)
from logwharf.small_tables import collect_metadata

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# Hold out every fifth sampled document per language for score calibration.
CALIBRATION_STEP = 5

_SPACE = ord(" ")
# Fibonacci hashing multiplier (2^32 divided by the golden ratio), which mixes the input into the top bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    classifier: LinearModel
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted language (``lang_pred``) and its probability (``score``).

        The full ``text`` is scored. The result is ``und`` with score 0 if the text is null or has no letters,
        or if the model has no languages. Ties are broken by language sort order.
        """
        return apply_text_udf(self._predict, "lang_pred string, score double", text)

    def accepts(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return whether ``text`` is in a known language. An empty model rejects only texts without letters."""
        if not self.languages:
            return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
        score = self.predict(text)["score"]
        return (score > 0) & (score >= min_score)

    def _predict(self, texts: TextBatch) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = softmax(
            self.classifier.margins(_tf_idf(self.idf, texts)) / self.temperature
        )
        has_letters = pc.match_substring_regex(texts.strings, r"\pL")
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return pc.if_else(has_letters, predictions, UNDETERMINED), pc.if_else(
            has_letters, probs.max(axis=1), 0.0
        )


def train_language_model(
    docs: DataFrame, max_rows: int = 4_000, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on documents with a non-null ``lang`` and at least one letter.

    Document frequencies use all eligible documents. Weights and temperature are fitted on a stratified sample of
    at most ``max_rows``, with an equal quota per language. Rows are not deduplicated, ids may be null, and other
    columns are ignored. Returns an empty model if no documents are eligible.
    """
    eligible_df = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled_df = eligible_df.select("doc_id", "text", F.col("lang").alias("label"))
    lang_counts = dict(
        sorted(collect_metadata(labelled_df.groupBy("label").count(), "languages"))
    )
    if not lang_counts:
        return LanguageModel(
            [], np.zeros(0), LinearModel(np.zeros(0, int), np.zeros((0, 0))), 1.0
        )
    idf = (
        np.log(
            (1 + sum(lang_counts.values())) / (1 + _document_frequencies(labelled_df))
        )
        + 1
    ).astype(np.float32)

    sample_rates = [
        min(1.0, max_rows / len(lang_counts) / count) for count in lang_counts.values()
    ]
    sample_rate = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(sample_rates))[
        F.col("label")
    ]
    rows, labels = sample_examples(
        labelled_df, sample_rate, max_rows, partial(_tf_idf, idf)
    )
    targets = np.eye(len(lang_counts))[
        pc.index_in(labels, pa.array(list(lang_counts))).to_numpy()
    ]
    is_held_out = (targets.cumsum(axis=0) * targets).sum(axis=1) % CALIBRATION_STEP == 0
    classifier = optimizer.fit(rows, targets, np.flatnonzero(~is_held_out))
    temperature = fit_temperature(
        classifier.margins(rows.where(is_held_out)), targets[is_held_out]
    )
    return LanguageModel(list(lang_counts), idf, classifier, temperature)


def fit_temperature(margins: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out ``margins``, or 1 if there are none.

    Targets are smoothed as in Platt scaling to avoid overconfidence when the sample has no misclassifications.
    """
    if not len(targets):
        return 1.0
    smoothed = (len(targets) * targets + 1 / targets.shape[1]) / (len(targets) + 1)

    def cross_entropy(temperature: float) -> float:
        scaled = margins / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (smoothed * scaled).sum()

    return float(min(np.geomspace(1 / 32, 32, 161), key=cross_entropy))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the documents containing each feature. Each task pre-aggregates to at most one row per feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(FEATURES, np.int64)
        for batch in batches:
            totals += np.bincount(
                _count_ngrams(TextBatch(batch["text"])).features, minlength=FEATURES
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts_df = map_texts(
        docs.select("text"), count_partition, "feature long, documents long"
    )
    counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        counts["feature"].to_numpy(), counts["documents"].to_numpy(), FEATURES
    )


def _tf_idf(idf: np.ndarray, texts: TextBatch) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.unit_length((1 + np.log(counts.values)) * idf.take(counts.features))


def _count_ngrams(texts: TextBatch) -> SparseRows:
    """Count hashed, lowercased character n-grams. Non-letters become spaces, and each text is space-padded."""
    code_points, bounds = texts.code_points()
    padding = MAX_NGRAM_LENGTH - 1
    chars = np.insert(
        CharacterTable(_normalize_character, np.uint32)[code_points],
        np.repeat(bounds, padding),
        _SPACE,
    )
    text_ids = segment_ids(bounds + padding * np.arange(len(bounds)), np.uint32)
    hashes = np.ones(len(text_ids), np.uint32)
    occurrences = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + chars[shift : shift + len(hashes)]
        ) * _HASH_MULTIPLIER
        occurrences.append((text_ids, hashes))
    return count_features(len(texts), occurrences)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
