"""Quality rules: an ordered decision list learned from labelled text statistics.

Statistics of every whole text are computed once. Sequential covering then learns
rules that find low-quality documents: each rule is a conjunction of thresholds, grown
on two thirds of the remaining labelled rows and pruned on the other third. The list
becomes one Spark conditional expression over the statistics.

Null texts count as empty. Rows with equal ids are judged one by one. Labels that are
null are ignored; without both kinds of labels no rule is learned and every text passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pyspark.sql.types import LongType, StructField, StructType

from rulegate.llm import text as T
from rulegate.llm.samples import uniform_sample

#: Counts made for every text.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks",
)

_COUNT_FIELDS = [StructField(name, LongType()) for name in COUNTS]

#: Shares that the rules compare with thresholds, each as (numerator, denominator).
SHARES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "words": ("n_words", None),
}


def _classes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(chars)] = 1
    return table


_SYMBOLS = _classes(b"#*$%&|<>")
_UPPER = _classes(bytes(range(65, 91)))
_DIGITS = _classes(b"0123456789")
_MARKS = _classes(b"!?.,;:")
#: First bytes of characters that belong to words.
_WORD_CHARS = np.array([not T.WHITE_SPACE[b] and b & 0xC0 != 0x80 for b in range(256)], np.int32)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """True where the same key occurs more than once in the same row."""
    order = np.lexsort((keys, rows))
    k, r = keys[order], rows[order]
    same = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _line_counts(data: np.ndarray) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one, in one text."""
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch], text: str, kept: list[str]) -> Iterator[pa.RecordBatch]:
    """The kept columns and the counts of each row."""
    for batch in batches:
        data, offsets = T.byte_column(batch, text)
        counts = {name: np.zeros(batch.num_rows, np.int64) for name in COUNTS}
        for lo, hi in T.slices(offsets):
            bounds = offsets[lo : hi + 1]
            words, at = T.word_hashes(data, bounds, T.EXACT)
            n, sizes = hi - lo, np.diff(at)
            rows = np.repeat(np.arange(n), sizes)
            counts["n_words"][lo:hi] = sizes
            windows, starts = T.shingles(words, at, 3, whole_if_short=False)
            window_rows = np.repeat(np.arange(n), np.diff(starts))
            first = np.arange(len(windows)) - starts[window_rows] + at[window_rows]
            twice = first[_repeats(windows, window_rows)]
            covered = np.zeros(len(words) + 2, bool)
            for j in range(3):
                covered[twice + j] = True
            counts["n_repeat_words"][lo:hi] = np.bincount(rows[covered[: len(words)]], minlength=n)
            part, inner = data[bounds[0] : bounds[-1]], bounds - bounds[0]
            for name, table in (
                ("word_chars", _WORD_CHARS), ("n_symbols", _SYMBOLS), ("n_upper", _UPPER),
                ("n_digits", _DIGITS), ("n_marks", _MARKS),
            ):
                total = np.r_[0, np.cumsum(np.take(table, part, mode="clip"), dtype=np.int64)]
                counts[name][lo:hi] = np.diff(total[inner])
            for row in range(lo, hi):
                one = data[offsets[row] : offsets[row + 1]]
                counts["n_lines"][row], counts["n_dup_lines"][row] = _line_counts(one)
        yield pa.record_batch(
            [*(batch.column(batch.schema.get_field_index(c)) for c in kept), *map(pa.array, counts.values())],
            names=[*kept, *COUNTS],
        )


def text_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per input row: its id and the counts of COUNTS over its whole text."""
    texts = docs.select(id_column, F.col("text").cast("string").alias("text"))
    schema = StructType([docs.schema[id_column], *_COUNT_FIELDS])
    return texts.mapInArrow(lambda batches: _measure(batches, "text", [id_column]), schema)


def share(name: str) -> Column:
    """One of SHARES as a column over the counts; 0 where its denominator is 0."""
    top, bottom = SHARES[name]
    if bottom is None:
        return F.col(top).cast("double")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    """``share >= threshold`` if ``above``, else ``share <= threshold``."""

    share: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = share(self.share)
        return value >= self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects a document if all conditions hold; precision as seen on the pruning rows."""

    conditions: tuple[Condition, ...]
    precision: float


def _covers(conditions: list[Condition], x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in conditions:
        column = x[:, list(SHARES).index(c.share)]
        hit &= column >= c.threshold if c.above else column <= c.threshold
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the threshold of the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(x), bool)
    while len(rule) < max_conditions and (~bad[inside]).any():
        p0, all0 = bad[inside].sum(), inside.sum()
        best, chosen = 1e-9, None
        for f, name in enumerate(SHARES):
            order = np.argsort(x[inside, f], kind="stable")
            values, hits = x[inside, f][order], bad[inside][order]
            ends = np.flatnonzero(values[1:] != values[:-1]) + 1
            if not len(ends):
                continue
            below = np.r_[0, np.cumsum(hits)][ends]
            for above, p, n in ((False, below, ends), (True, p0 - below, all0 - ends)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p > 0, p * (np.log2(p / n) - np.log2(p0 / all0)), 0.0)
                at = int(np.argmax(gain))
                if gain[at] > best:
                    middle = (values[ends[at] - 1] + values[ends[at]]) / 2
                    best, chosen = gain[at], Condition(name, above, float(middle))
        if chosen is None:
            break
        rule.append(chosen)
        inside &= _covers([chosen], x)
    return rule


def _prune(rule: list[Condition], x: np.ndarray, bad: np.ndarray) -> tuple[list[Condition], float]:
    """Keep the leading conditions that judge the pruning rows best, and their precision."""
    best, kept, precision = -np.inf, rule, 0.0
    for k in range(1, len(rule) + 1):
        hit = _covers(rule[:k], x)
        p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
        worth = (p - n) / (p + n) if p + n else -1.0
        if worth > best:
            best, kept, precision = worth, rule[:k], p / (p + n) if p + n else 0.0
    return kept, precision


def learn_rules(
    x: np.ndarray, bad: np.ndarray, min_precision: float = 0.9, max_rules: int = 24, max_conditions: int = 4, seed: int = 7
) -> list[Rule]:
    """Sequential covering over rows of SHARES: grow a rule, prune it, drop what it covers.

    Stops when a pruned rule is right for less than ``min_precision`` of the pruning
    rows that it covers, so doubtful documents are kept.
    """
    order = np.random.default_rng(seed).permutation(len(x))
    x, bad = x[order], bad[order]
    rules: list[Rule] = []
    while len(rules) < max_rules and bad.sum() >= 3:
        grow = np.arange(len(x)) % 3 != 0
        rule = _grow(x[grow], bad[grow], max_conditions)
        if not rule:
            break
        rule, precision = _prune(rule, x[~grow], bad[~grow])
        if precision < min_precision:
            break
        rules.append(Rule(tuple(rule), precision))
        left = ~_covers(rule, x)
        x, bad = x[left], bad[left]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row of statistics, from 1; null if none does."""
    verdict = None
    for number, rule in enumerate(rules, 1):
        hit = rule.conditions[0].column()
        for condition in rule.conditions[1:]:
            hit = hit & condition.column()
        verdict = F.when(hit, number) if verdict is None else verdict.when(hit, number)
    return F.lit(None).cast("int") if verdict is None else verdict.cast("int")


def labelled_shares(
    statistics: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> tuple[np.ndarray, np.ndarray]:
    """Shares and labels (True: low quality) of at most ``max_rows`` labelled documents.

    They are a uniform sample of the labels, drawn before the statistics are joined, so
    what reaches Spark's driver is bounded. An id counts once, however often it occurs.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("_quality")
    )
    rows = (
        statistics.join(uniform_sample(known, "doc_id", max_rows), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("_quality", *(share(n).alias(n) for n in SHARES))).alias("_row"))
        .select(F.xxhash64("doc_id").alias("_h"), "_row.*")
        .toPandas()
        .sort_values("_h")
    )
    return rows[list(SHARES)].to_numpy(np.float64), rows["_quality"].to_numpy() == 0


def judge(statistics: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add ``rule`` (the rule that rejects the document, or null) to the statistics."""
    rules = learn_rules(*labelled_shares(statistics, labels, max_labelled))
    return statistics.withColumn("rule", rule_number(rules))


def drop_rejected(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents, all columns kept, that no rule rejects; texts are measured where they lie."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    plain, text = docs.toDF(*names), names[docs.columns.index("text")]
    schema = StructType([*plain.schema.fields, *_COUNT_FIELDS])
    measured = plain.mapInArrow(lambda batches: _measure(batches, text, names), schema)
    return measured.where(rule_number(rules).isNull()).select(*names).toDF(*docs.columns)
