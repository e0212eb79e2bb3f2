"""Identify a text's language in two stages: first its family, then the language within the family.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams. Families are
classified one-vs-rest. Languages within a family are classified by one-vs-one voting, so each SVM
can focus on the few features that distinguish two closely related languages.

The SVMs only choose among the languages seen in training. Unknown languages are detected
separately, by scoring the text's n-grams against each language's frequency profile.
"""

import itertools
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from plimsoll.llm.frames import expand_struct
from plimsoll.llm.texts import as_bytes, make_batched_udf, struct_array

UNDETERMINED = "und"

# Closely related languages, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
}

# Each SVM has 64 kB of weights, so these limits keep the model small enough to broadcast.
MAX_LANGUAGES = 512
MAX_MACHINES = 2048

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# Short texts are hardest to classify, so each training text is augmented with excerpts of these word counts.
_EXCERPT_WORD_COUNTS = (1, 2, 3, 5, 8, 20)
_SVM_COST = 4.0
_EPOCHS = 4
# A text that lies on an SVM's margin is assumed to be classified correctly with odds of e ** 4 to one.
_LOG_ODDS_AT_MARGIN = 4.0
# Fraction of a language's n-grams assumed to be noise, such as those from names and numbers.
_OUTLIER_FRACTION = 0.05

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages, with one weight column per language pair in `np.triu_indices` order."""

    name: str
    languages: list[str]
    weights: np.ndarray

    def vote(self, features: Features) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and its minimum margin, which also breaks ties."""
        margins = np.zeros((len(self.languages),) * 2)
        margins[np.triu_indices(len(margins), 1)] = _compute_margins(
            self.weights, features
        )
        margins -= margins.T
        np.fill_diagonal(margins, np.inf)
        winner = np.lexsort([-margins.min(axis=1), -(margins > 0).sum(axis=1)])[0]
        return self.languages[winner], margins[winner].min()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, with a one-vs-rest weight column for each family.

    `profiles` has one column per language: the log odds of each n-gram relative to a uniform distribution.
    """

    families: list[LanguageFamily]
    weights: np.ndarray
    profiles: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, confidence score and family for each text."""
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        languages, scores, families = zip(
            *(
                (
                    self._predict(_extract_features(text))
                    if has_letter and self.families
                    else (UNDETERMINED, 0.0, None)
                )
                for text, has_letter in zip(as_bytes(pc.utf8_lower(texts)), letter_mask)
            )
        )
        return struct_array(
            lang_pred=languages, score=scores, family=pa.array(families, pa.string())
        )

    def recognise(self, min_score: float, texts: pa.Array) -> pa.Array:
        """Return each text's language, or null if it is unknown to the model or scores below `min_score`."""
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        languages = (
            (
                self._recognise(_extract_features(text), min_score)
                if has_letter and self.families
                else None
            )
            for text, has_letter in zip(as_bytes(pc.utf8_lower(texts)), letter_mask)
        )
        return pa.array(languages, pa.string())

    def _recognise(self, features: Features, min_score: float) -> str | None:
        language, score, _ = self._predict(features)
        # With only one or two families, every text matches one of them, so the SVM margins alone are not enough.
        is_known = (
            _compute_margins(self.weights, features).max() > 0
            and _compute_margins(self.profiles, features).max() > 0
        )
        return language if is_known and score >= min_score else None

    def _predict(self, features: Features) -> tuple[str, float, str]:
        margins = _compute_margins(self.weights, features)
        best = margins.argmax()
        family_margin = (
            margins[best] - np.delete(margins, best).max(initial=-np.inf)
        ) / 2
        language, margin = self.families[best].vote(features)
        return (
            language,
            float(_margin_to_confidence(family_margin) * _margin_to_confidence(margin)),
            self.families[best].name,
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`, using at most `sample_size` distinct texts split evenly across languages.

    Rows with a null label or no letters in the text are skipped. Sampling is based on text hashes,
    so the model is deterministic regardless of row order or duplicate rows.
    """
    examples, labels = _sample_training_examples(labelled_df, sample_size)
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    pairs = {
        name: list(itertools.combinations(languages, 2))
        for name, languages in languages_by_family.items()
    }
    if len(languages_by_family) + sum(map(len, pairs.values())) > MAX_MACHINES:
        raise ValueError(
            f"These families need more than {MAX_MACHINES} machines; divide the largest."
        )

    def fit_svms(targets: list[np.ndarray]) -> np.ndarray:
        return (
            np.array([_fit_svm(examples, y) for y in targets], np.float32)
            .reshape(-1, _N_FEATURES)
            .T.copy()
        )

    fitted_families = [
        LanguageFamily(
            name,
            languages,
            fit_svms(
                [1 * (labels == pos) - 1 * (labels == neg) for pos, neg in pairs[name]]
            ),
        )
        for name, languages in languages_by_family.items()
    ]
    weights = fit_svms(
        [
            np.where(np.isin(labels, languages), 1, -1)
            for languages in languages_by_family.values()
        ]
    )
    full_texts = slice(None, None, 1 + len(_EXCERPT_WORD_COUNTS))
    return LanguageModel(
        fitted_families,
        weights,
        _build_language_profiles(examples[full_texts], labels[full_texts]),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, a confidence `score` from 0 to 1, and the language's `family`.

    Predictions use the full `text` and no other column, so identical texts get identical results.
    Texts that are null or contain no letters get `und`, with score 0 and a null family, as do all
    texts if the model had no training data. Exact ties resolve to the first label in sort order.
    """
    return expand_struct(
        docs,
        make_batched_udf(
            model.predict, "lang_pred string, score double, family string"
        )("text"),
    )


def predict_known_language(
    text: Column, model: LanguageModel, min_score: float
) -> Column:
    """Return the language `identify_language` predicts, or null if the text appears to be in an unknown language.

    The score must be at least `min_score`, some family must have a positive one-vs-rest margin, and
    the text's n-grams must have positive weighted log odds in at least one language profile.
    """
    return make_batched_udf(partial(model.recognise, min_score), "string")(text)


def _sample_training_examples(
    labelled_df: DataFrame, sample_size: int
) -> tuple[list[Features], np.ndarray]:
    """Collect features and labels for a stratified sample. Feature size is bounded regardless of text length."""
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, sample_size):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, sample_size)} languages."
        )
    if not counts:
        return [], np.array([], object)
    quota = sample_size // len(counts)
    # Pre-filter to slightly more than the quota, so no window partition holds all rows of a large language.
    fractions = create_map(
        *(lit(value) for lang, n in counts for value in (lang, (1.5 * quota + 30) / n))
    )
    featurize = make_batched_udf(
        _featurize_with_excerpts,
        "array<struct<indices: array<smallint>, values: array<float>>>",
    )
    sample = (
        valid_df.filter(col("draw") <= fractions[col("lang")])
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= quota)
        .select("lang", "draw", featurize("text").alias("examples"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    examples = [
        tuple(field.values.to_numpy() for field in row.values())
        for row in pc.list_flatten(sample["examples"])
    ]
    return examples, np.repeat(
        np.array(sample["lang"].to_pylist(), object), 1 + len(_EXCERPT_WORD_COUNTS)
    )


def _featurize_with_excerpts(texts: pa.Array) -> pa.Array:
    """Extract features from each text and its excerpts."""
    features = []
    for text in as_bytes(pc.utf8_lower(texts)):
        words = text.split()
        starts = np.random.default_rng(zlib.crc32(text)).integers(
            len(words), size=len(_EXCERPT_WORD_COUNTS)
        )
        excerpts = (
            b" ".join(words[start : start + n])
            for start, n in zip(starts, _EXCERPT_WORD_COUNTS)
        )
        features.append([_extract_features(example) for example in (text, *excerpts)])
    return pa.array(
        features,
        pa.list_(
            pa.struct(
                {"indices": pa.list_(pa.int16()), "values": pa.list_(pa.float32())}
            )
        ),
    )


def _extract_features(text: bytes) -> Features:
    """Return the square roots of a text's hashed n-gram relative frequencies, as a sparse unit vector."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    ngrams = data.astype(np.uint32)
    counts = np.zeros(_N_FEATURES, np.int64)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        np.add.at(counts, (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS), 1)
        ngrams = (ngrams[:-1] << 8) | data[n:]
    indices = np.flatnonzero(counts > 0)
    return indices.astype(np.int16), np.sqrt(
        counts[indices] / counts.sum(), dtype=np.float32
    )


def _build_language_profiles(
    examples: list[Features], labels: np.ndarray
) -> np.ndarray:
    """Compute, per language, the log ratio of each n-gram's smoothed mean frequency to the uniform frequency."""
    languages, label_indices = np.unique(labels, return_inverse=True)
    frequencies = np.zeros((_N_FEATURES, len(languages)), np.float32)
    for (indices, values), label_index in zip(examples, label_indices):
        frequencies[indices, label_index] += values**2
    return np.log(
        (1 - _OUTLIER_FRACTION) * _N_FEATURES * frequencies / frequencies.sum(axis=0)
        + _OUTLIER_FRACTION
    )


def _compute_margins(weights: np.ndarray, features: Features) -> np.ndarray:
    indices, values = features
    return values @ weights.take(indices, axis=0)


def _margin_to_confidence(margin: float) -> float:
    return (1 + np.tanh(_LOG_ODDS_AT_MARGIN * margin / 2)) / 2


def _fit_svm(examples: list[Features], labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights with hinge loss on examples labelled 1 or -1. Examples labelled 0 are ignored.

    Uses dual coordinate descent (Hsieh et al., "A Dual Coordinate Descent Method for
    Large-scale Linear SVM", 2008) and assumes unit-norm feature vectors.
    """
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(np.flatnonzero(labels)).tolist():
            (indices, values), label = examples[i], int(labels[i])
            dual = min(
                max(duals[i] + 1 - label * float(values @ weights.take(indices)), 0.0),
                _SVM_COST,
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * label * values
                duals[i] = dual
    return weights
