"""Secret scan: candidate strings in texts, judged by a random forest trained on labelled findings.

Candidates are runs of at least 12 letters, digits and ``+/_-``, strings in quotes without
white space, and whatever follows a credential's name; they can overlap. The forest sees a candidate's length, how its characters follow one another
(changes of character class, and surprise under the transitions of ordinary text), how
much of it dictionary words cover, whether it stands in a path, and how often the words
before it stood before secrets in the labelled findings. Other candidates in a labelled
text than its finding are examples of ordinary text.

The dictionary and the transitions come from all documents; what reaches Spark's driver
has a fixed size. Null texts are empty. Rows are scanned one by one, whether or not
their ids repeat. Without both true and false labelled findings every candidate is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T
from rulegate.llm.samples import uniform_sample

RUN = re.compile(rb"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])([A-Za-z0-9+/_-]{12,})")
QUOTED = re.compile(rb"""(?<![A-Za-z0-9])(?:"(?=([^"\s]++)")|'(?=([^'\s]++)'))""")
#: A credential's name and its value: in quotes, or up to white space or the next assignment.
NAMED = re.compile(
    rb"""(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|authorization|bearer|(?:api|access|private)[_-]?key)"""
    rb"""[\w-]{0,20}["'\]]{0,2}(?:\s{0,4}(?::=|=>|=|:)\s{0,4}|\s{1,4}is\s{1,4}|\s{1,4})"""
    rb"""(?:"([^"\n]++)"|'([^'\n]++)'|((?:(?![&;,][\w.-]{1,40}=)\S)++))"""
)
WORD = re.compile(r"[^\W\d_]+")
#: Bytes before and after a candidate that are looked at.
BEFORE, AFTER = 48, 8
FEATURES = [
    "length", "class_changes", "surprise", "dictionary_share", "in_path", "assigned", "quoted", "neighbour_odds", "named",
]

#: Character classes of the transitions: 1 to 26 for a letter of either case, 27 for digits, 0 for others.
_CLASSES = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[48:58] = 27
_KIND = np.zeros(256, np.int8)
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 1, 2, 3


@dataclass(frozen=True)
class Language:
    """What ordinary text looks like: surprise in bits per transition, and frequent words."""

    surprise: np.ndarray
    words: frozenset[str]


def learn_language(docs: DataFrame, max_words: int = 5000) -> Language:
    """Transitions and the most frequent words of four letters or more, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(_CLASSES**2, np.int64)
        for batch in batches:
            data, offsets = T.byte_column(batch, "text")
            for at in range(int(offsets[0]), int(offsets[-1]), T.SLICE_BYTES):
                classes = _CLASS[data[at : min(at + T.SLICE_BYTES + 1, int(offsets[-1]))]]
                pairs += np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=_CLASSES**2)
        yield pa.record_batch([pa.array(np.arange(_CLASSES**2)), pa.array(pairs)], names=["pair", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    counts = np.ones(_CLASSES**2)
    for row in texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] += row["n"]
    table = counts.reshape(_CLASSES, _CLASSES)
    words = texts.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where(F.length("word") >= 4)
    frequent = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(max_words).collect()
    return Language(-np.log2(table / table.sum(axis=1, keepdims=True)), frozenset(r["word"] for r in frequent))


def dictionary_share(value: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary words cover, longest words first."""
    at, covered, low = 0, 0, value.lower()
    while at < len(low):
        size = next((n for n in range(min(16, len(low) - at), 3, -1) if low[at : at + n] in words), 0)
        covered, at = covered + size, at + max(size, 1)
    return covered / len(low)


def candidates(text: bytes) -> list[tuple[int, int, bool]]:
    """(start, end, whether a credential's name stands before it) of all candidates, in bytes."""
    spans = {m.span(m.lastindex): False for pattern in (RUN, QUOTED) for m in pattern.finditer(text)}
    for m in NAMED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(b"\"',;.)"))
        if end > start:
            spans[start, end] = True
    return [(*span, named) for span, named in sorted(spans.items())]


def finding(described: list[list[float]]) -> int:
    """Which of a labelled text's candidates is its finding: one assigned to a credential's name, else the most surprising."""
    at = {name: i for i, name in enumerate(FEATURES)}
    weight = lambda x: (x[at["named"]] * max(x[at["assigned"]], x[at["quoted"]]), x[at["surprise"]] * x[at["length"]])
    return max(range(len(described)), key=lambda i: weight(described[i]))


def describe(text: bytes, start: int, end: int, named: bool, language: Language, odds: dict[str, float]) -> list[float]:
    """The FEATURES of one candidate."""
    value = np.frombuffer(text, np.uint8, end - start, start)
    before, after = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
    kinds, classes = _KIND[value], _CLASS[value]
    near = [odds.get(w, 0.0) for w in neighbours(before)]
    return [
        float(len(value)),
        float((kinds[1:] != kinds[:-1]).sum() / max(len(value) - 1, 1)),
        float(language.surprise[classes[:-1], classes[1:]].sum() / max(len(value) - 1, 1)),
        dictionary_share(value.tobytes().decode("utf-8", "replace"), language.words),
        float(b"/" in value.tobytes() or before[-1:] in b"/.\\" and before[-1:] != b"" or after[:1] == b"." and after[1:2].isalpha()),
        float(before.rstrip(b" \"'")[-1:] in (b"=", b":")),
        float(before[-1:] in (b'"', b"'")),
        max(near, key=abs, default=0.0),
        float(named),
    ]


def neighbours(before: bytes) -> list[str]:
    """The last three words before a candidate."""
    return [w.lower() for w in WORD.findall(before.decode("utf-8", "ignore"))[-3:]]


def find_candidates(docs: DataFrame, language: Language, odds: dict[str, float], id_column: str = "doc_id") -> DataFrame:
    """(id, start, end, value, is_finding, FEATURES) of every candidate; offsets are code points.

    ``is_finding`` marks the one candidate that the label of a labelled text is about.
    """
    shared = docs.sparkSession.sparkContext.broadcast((language, odds))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language, odds = shared.value
        for batch in batches:
            data, offsets = T.byte_column(batch, "text")
            owners, rows = [], []
            for row in range(batch.num_rows):
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                byte, char = 0, 0
                spans = candidates(text)
                described = [describe(text, *span, language, odds) for span in spans]
                main = finding(described) if spans else -1
                for i, (start, end, _) in enumerate(spans):
                    char += len(text[byte:start].decode("utf-8", "ignore"))
                    byte = start
                    owners.append(row)
                    value = text[start:end].decode("utf-8", "replace")
                    rows.append([char, char + len(value), value, i == main, *described[i]])
            columns = list(zip(*rows)) or [[]] * (4 + len(FEATURES))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), *[pa.float64()] * len(FEATURES)]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(owners, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[id_column, "start", "end", "value", "is_finding", *FEATURES],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    fields = ", ".join(f"{name} double" for name in FEATURES)
    return docs.select(id_column, F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"`{id_column}` {kind}, start long, end long, value string, is_finding boolean, {fields}"
    )


def neighbour_odds(labelled: DataFrame, language: Language, max_words: int = 2000) -> dict[str, float]:
    """Log odds of a true finding for words that stand before findings."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, true in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text.encode()
                spans = candidates(text)
                if spans:
                    start = spans[finding([describe(text, *span, language, {}) for span in spans])][0]
                    out += [(w, true) for w in set(neighbours(text[max(0, start - BEFORE) : start]))]
            columns = list(zip(*out)) or [[], []]
            yield pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.bool_())], names=["word", "true"])

    counts = labelled.select("text", "is_secret").mapInArrow(words, "word string, true boolean").groupBy("word").agg(
        F.count_if("true").alias("t"), F.count_if(~F.col("true")).alias("f")
    )
    rows = counts.where("t + f >= 5").orderBy(F.desc(F.col("t") + F.col("f")), "word").limit(max_words).collect()
    return {r["word"]: float(np.log((r["t"] + 1) / (r["f"] + 1))) for r in rows}


def scan_secrets(
    docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", max_labelled: int = 20_000, trees: int = 40, depth: int = 6
) -> DataFrame:
    """(id, start, end, value, probability, is_secret) of every candidate in the documents.

    ``labelled``: (text, is_secret), each text around one finding. At most
    ``max_labelled`` of them, those with the smallest hash, train the forest: half give
    the odds of neighbouring words, half the trees.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    language = learn_language(docs)
    known = labelled.where("text is not null and is_secret is not null").select(F.col("text").cast("string").alias("text"), "is_secret")
    rows = uniform_sample(known, "text", max_labelled).withColumn("h", F.xxhash64("text"))
    odds = neighbour_odds(rows.where("h % 2 = 0"), language)
    examples = find_candidates(rows.where("h % 2 != 0"), language, odds, "is_secret")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assemble.transform(examples.withColumn("label", (F.col("is_secret") & F.col("is_finding")).cast("double")))
    found = find_candidates(docs, language, odds, id_column)
    if examples.select("label").distinct().count() < 2:
        return found.select(id_column, "start", "end", "value", F.lit(1.0).alias("probability"), F.lit(True).alias("is_secret"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3).fit(examples.select("label", "features"))
    judged = forest.transform(assemble.transform(found))
    probability = vector_to_array("probability")[1]
    return judged.select(id_column, "start", "end", "value", probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
