"""Language identification by hierarchical discrimination.

A text is described by the shares of its byte trigrams (letters only, lower case, words
apart). Linear support vector machines first tell language families from each other, then
the languages of the winning family, one machine for each pair of classes. So closely
related languages are separated by machines that saw only them.

Null texts and texts without a letter are ``und`` (undetermined) with score 0; so is every
text if no labelled text was learned from. With one learned language, every other text
gets it with score 1. Ids may be of any type, and repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rulegate.llm import text as T
from rulegate.llm.samples import labelled_sample

UNDETERMINED = "und"
#: Trigrams are hashed to this many features.
FEATURES = 4096

#: Language families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "nb", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayic": ("id", "jv", "ms", "su"),
    "dravidian": ("kn", "ml", "ta", "te"),
}
_FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_CODES = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


def family(language: str) -> str:
    """The family of a language tag such as ``de`` or ``de-AT``."""
    return _FAMILY_OF.get(language.lower().split("-")[0].split("_")[0], language)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Feature of the three bytes from each place on, but for the last two places."""
    codes = _CODES[data]
    joined = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(20)


def describe(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, features: rows x FEATURES) of lower-cased whole texts; each row has length 1, or 0 if empty.

    A feature is the square root of its trigrams' share, so frequent ones do not drown the rest.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    data, offsets = T.byte_column(pa.record_batch([padded], names=["text"]), "text")
    for lo, hi in T.slices(offsets):
        for at in range(lo, hi, 128):
            bounds = offsets[at : min(at + 128, hi) + 1]
            rows = len(bounds) - 1
            counts = np.zeros(rows * FEATURES, np.float32)
            for start in range(bounds[0], max(bounds[-1] - 2, bounds[0]), T.SLICE_BYTES):
                part = data[start : min(start + T.SLICE_BYTES + 2, bounds[-1])]
                if len(part) < 3:
                    continue
                row = np.repeat(np.arange(rows), np.diff(np.clip(bounds, start, start + len(part))))
                places = (row[:-2] * FEATURES + _trigrams(part))[row[:-2] == row[2:]]
                counts += np.bincount(places, minlength=len(counts))
            counts = counts.reshape(rows, FEATURES)
            yield at, np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def train_machine(x: np.ndarray, side: np.ndarray, cost: float = 10.0, sweeps: int = 30, seed: int = 3) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine; ``side``: 1 or -1.

    Dual coordinate descent on the squared hinge loss. Rows of the rarer side cost more,
    so that both sides weigh the same.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    share = np.where(side > 0, (side > 0).mean(), (side < 0).mean())
    diagonal = share / cost
    own = (x * x).sum(axis=1) + diagonal
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    random = np.random.default_rng(seed)
    for _ in range(sweeps):
        moved = 0.0
        for i in random.permutation(len(x)):
            gradient = side[i] * (x[i] @ weights) - 1 + diagonal[i] * alpha[i]
            new = max(alpha[i] - gradient / own[i], 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * side[i] * x[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights.astype(np.float32)


@dataclass(frozen=True)
class Discriminator:
    """Tells classes apart with one machine for each pair (first positive, second negative)."""

    classes: tuple[str, ...]
    pairs: np.ndarray
    machines: np.ndarray

    def judge(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning class, and how surely it beats the others (0 to 1), of each row."""
        sure = np.ones((len(x), len(self.classes)))
        if len(self.pairs):
            margins = x @ self.machines[:, :-1].T + self.machines[:, -1]
            first = 1 / (1 + np.exp(-3 * np.clip(margins.astype(np.float64), -30, 30)))
            sure = np.zeros_like(sure)
            for (a, b), p in zip(self.pairs, first.T):
                sure[:, a] += p
                sure[:, b] += 1 - p
            sure /= len(self.classes) - 1
        chosen = sure.argmax(axis=1)
        return chosen, sure[np.arange(len(x)), chosen]


def _discriminator(x: np.ndarray, labels: np.ndarray) -> Discriminator:
    classes = tuple(sorted(set(labels.tolist())))
    pairs = list(combinations(range(len(classes)), 2))
    machines = []
    for a, b in pairs:
        own = np.flatnonzero((labels == classes[a]) | (labels == classes[b]))
        machines.append(train_machine(x[own], np.where(labels[own] == classes[a], 1.0, -1.0)))
    return Discriminator(classes, np.array(pairs, int).reshape(-1, 2), np.array(machines, np.float32).reshape(-1, x.shape[1] + 1))


@dataclass(frozen=True)
class LanguageModel:
    """``families`` tells families apart, ``languages`` the languages within each family."""

    families: Discriminator
    languages: dict[str, Discriminator]

    def judge(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language, score) of each row of features."""
        chosen, score = self.families.judge(x)
        language = np.empty(len(x), object)
        for number, name in enumerate(self.families.classes):
            rows = np.flatnonzero(chosen == number)
            if len(rows):
                inner, sure = self.languages[name].judge(x[rows])
                language[rows] = np.array(self.languages[name].classes, object)[inner]
                score[rows] *= sure
        return language, score


def learn_languages(labelled: DataFrame, key: str, label: str = "lang", max_rows: int = 1600) -> LanguageModel | None:
    """Fit the machines on at most ``max_rows`` labelled texts, shared out evenly over the languages.

    Only their features reach Spark's driver. None without a labelled text that has a letter.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in describe(batch.column(1)):
                rows = pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary())
                yield pa.record_batch([batch.column(0).slice(at, len(x)), rows], names=["label", "x"])

    rows = labelled.where(F.col("text").rlike(r"\p{L}")).select(
        F.col(label).cast("string").alias("label"), F.col(key).alias("key"), F.col("text").cast("string").alias("text")
    )
    sample = labelled_sample(rows, "label", "key", max_rows).select("label", "text")
    found = sorted((r.label, bytes(r.x)) for r in sample.mapInArrow(features, "label string, x binary").collect())
    if not found:
        return None
    languages = np.array([r[0] for r in found], object)
    x = np.frombuffer(b"".join(r[1] for r in found), np.float16).reshape(-1, FEATURES).astype(np.float32)
    families = np.array([family(name) for name in languages], object)
    inner = {name: _discriminator(x[families == name], languages[families == name]) for name in set(families.tolist())}
    return LanguageModel(_discriminator(x, families), inner)


def identify_languages(docs: DataFrame, model: LanguageModel | None, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of every document with ``lang_pred`` and ``score`` (0 to 1) of its whole text."""
    names = [f"column_{i}" for i in range(len(kept))]
    plain = docs.select(*(F.col(c).alias(n) for c, n in zip(kept, names)), F.col("text").cast("string").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            language = np.full(batch.num_rows, UNDETERMINED, object)
            score = np.zeros(batch.num_rows)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is not None:
                for at, x in describe(pc.fill_null(texts, "")):
                    rows = at + np.flatnonzero(letters[at : at + len(x)])
                    language[rows], score[rows] = model.judge(x[rows - at])
            columns = [*batch.columns[:-1], pa.array(language, pa.string()), pa.array(score)]
            yield pa.record_batch(columns, names=[*names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    schema = StructType([*plain.schema.fields[:-1], *added])
    return plain.mapInArrow(judge, schema).toDF(*kept, "lang_pred", "score")
