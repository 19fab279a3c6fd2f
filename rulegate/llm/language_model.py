"""A hierarchical Pitman-Yor language model over words, fitted and applied by Spark.

Every word is a customer in the restaurant of its context; every table there is a
customer of the one parent restaurant that all contexts share, whose own parent is
uniform over the known words and one unknown word. A context is the previous word,
hashed to one of ``contexts`` restaurants: frequent words have a restaurant nearly to
themselves and rare words share one, so the totals of all restaurants stay small while
the dishes grow with the corpus.

The work is dealt out by word. A task holds everything about its words: their counts in
every restaurant, hence the parent's customers, and the places in documents that ask for
them. Tasks resample the seating of each dish by Gibbs sweeps, given the totals of all
restaurants; the totals are summed by Spark and used in the next pass. Seeds depend on
the word bucket alone, so a task that runs again draws the same seating, and the last
pass scores with the very samples whose totals were summed: probabilities sum to one.

A text is its words (A-Z as a-z) and one end token. Null texts are empty. Ids are
integers; rows without one are left out, rows that share one are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from rulegate.llm import text as T
from rulegate.llm.tables import shuffle_partitions, stored

CONTEXTS = 4096
END = np.uint64(0x51ED270B7F4A7C15)
#: Tokens after which a task sorts and passes them on, and the most documents it then holds: their numbers have 15 bits.
CHUNK_TOKENS, CHUNK_DOCS = 1_500_000, 30_000


@dataclass(frozen=True)
class Totals:
    """What the samples of a pass add up to, over all words."""

    customers: np.ndarray  # per context
    tables: np.ndarray  # samples x contexts
    root_customers: np.ndarray  # per sample
    root_tables: np.ndarray  # per sample
    tokens: int
    words: int
    discount: float
    root_discount: float
    strength: float = 1.0
    root_strength: float = 1.0


TOKENS = pa.schema(
    [("bucket", pa.int64()), ("chunk", pa.int64()), ("words", pa.binary()), ("sizes", pa.binary()),
     ("contexts", pa.binary()), ("docs", pa.binary())]
)
_TOKENS_DDL = "bucket long, chunk long, words binary, sizes binary, contexts binary, docs binary"


def _chunk(number: int, buckets: int, parts: list[tuple], docs: list[tuple]) -> pa.RecordBatch:
    """Tokens sorted by word and cut by bucket, and one row (bucket -1) about the documents."""
    words, contexts, owners = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(words)
    words, contexts, owners = words[order], contexts[order], owners[order]
    starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    sizes = np.diff(np.r_[starts, len(words)]).astype(np.uint32)
    distinct = words[starts]
    bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    tokens = np.r_[starts, len(words)]
    rows = [
        (b, number, distinct[i:j].tobytes(), sizes[i:j].tobytes(), contexts[tokens[i] : tokens[j]].tobytes(), owners[tokens[i] : tokens[j]].tobytes())
        for b, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        if j > i
    ]
    ids, held, counts = (np.concatenate(p) for p in zip(*docs))
    rows.append((-1 - number % buckets, number, ids.tobytes(), counts.astype(np.uint32).tobytes(), held.tobytes(), b""))
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), TOKENS)], schema=TOKENS)


def _tokenize(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Documents (id, held_out, text) as chunks; a token's document carries held_out as its lowest bit."""
    number = TaskContext.get().partitionId() << 24
    parts, docs, n_tokens, n_docs = [], [], 0, 0
    for batch in batches:
        data, offsets = T.byte_column(batch, "text")
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        held = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
        cuts = [(a, min(a + CHUNK_DOCS, hi)) for lo, hi in T.slices(offsets) for a in range(lo, hi, CHUNK_DOCS)]
        for lo, hi in cuts:
            if n_docs + hi - lo > CHUNK_DOCS:
                yield _chunk(number, buckets, parts, docs)
                number, parts, docs, n_tokens, n_docs = number + 1, [], [], 0, 0
            words, at = T.word_hashes(data, offsets[lo : hi + 1], T.FOLDED)
            counts = np.diff(at) + 1
            owner = np.repeat(np.arange(hi - lo), counts)
            tokens = np.full(len(owner), END)
            ends = np.cumsum(counts) - 1
            inner = np.ones(len(owner), bool)
            inner[ends] = False
            tokens[inner] = words
            before = np.r_[END, tokens[:-1]]
            contexts = ((before >> np.uint64(9)) % np.uint64(CONTEXTS)).astype(np.uint16)
            parts.append((tokens, contexts, ((owner + n_docs) * 2 + held[lo:hi][owner]).astype(np.uint16)))
            docs.append((ids[lo:hi].astype(np.int64), held[lo:hi], counts))
            n_tokens, n_docs = n_tokens + len(tokens), n_docs + hi - lo
            if n_tokens > CHUNK_TOKENS:
                yield _chunk(number, buckets, parts, docs)
                number, parts, docs, n_tokens, n_docs = number + 1, [], [], 0, 0
    if parts:
        yield _chunk(number, buckets, parts, docs)


def _gather(table: pa.Table) -> pa.Table:
    """All chunks of one word bucket as one row of lists, so that later passes need no shuffle."""
    lists = [pa.array([table.column(n).to_pylist()], pa.list_(f.type)) for n, f in zip(TOKENS.names[1:], list(TOKENS)[1:])]
    return pa.table([pa.array([table.column("bucket")[0].as_py()]), *lists], names=TOKENS.names)


class Bucket:
    """The distinct (word, context) pairs of one bucket with their training counts.

    Tokens are counted and looked up chunk by chunk, so that those of a very frequent word are never held as numbers at once.
    """

    def __init__(self, row: dict):
        self.seed, self.row = row["bucket"], row
        self.words = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in row["words"]]))
        self.keys, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        parts, held = [], 0
        for chunk in range(len(row["chunk"])):
            keys, docs = self._tokens(chunk)
            keys, counts = np.unique(keys << np.uint64(1) | docs & np.uint64(1), return_counts=True)
            parts.append((keys >> np.uint64(1), np.where(keys & np.uint64(1), 0, counts)))
            held += len(keys)
            if held > len(self.keys) or chunk == len(row["chunk"]) - 1:
                self._add(parts)
                parts, held = [], 0
        self.word, self.context = (self.keys // np.uint64(CONTEXTS)).astype(np.int64), (self.keys % np.uint64(CONTEXTS)).astype(np.int64)
        self.word_count = np.bincount(self.word, self.count, minlength=len(self.words)).astype(np.int64)

    def _tokens(self, chunk: int) -> tuple[np.ndarray, np.ndarray]:
        """(word, context) as one number, and document, of each token of a chunk."""
        words, sizes, contexts, docs = (
            np.frombuffer(self.row[name][chunk], kind)
            for name, kind in (("words", np.uint64), ("sizes", np.uint32), ("contexts", np.uint16), ("docs", np.uint16))
        )
        word = np.searchsorted(self.words, words).astype(np.uint64) * np.uint64(CONTEXTS)
        return np.repeat(word, sizes) + contexts, docs

    def _add(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys, counts = (np.concatenate(p) for p in zip((self.keys, self.count), *parts))
        self.keys, place = np.unique(keys, return_inverse=True)
        self.count = np.bincount(place, counts, minlength=len(self.keys)).astype(np.int64)

    def places(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(chunk, pair of each token, document of each token)."""
        for chunk, number in enumerate(self.row["chunk"]):
            keys, docs = self._tokens(chunk)
            yield number, np.searchsorted(self.keys, keys), docs >> 1


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of each dish when they are seated anew, one after the other.

    ``weight`` is the restaurant's weight for a new table times the dish's probability in
    the parent. Beyond the eighth customer of a dish an eighth of those seated follow at
    a time, with one probability.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        step = np.minimum(max(1, seated // 8), customers[active] - seated)
        new = weight[active] / (weight[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(step, np.minimum(new, 1.0))
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return tables


def seatings(bucket: Bucket, totals: Totals, burn_in: int, samples: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Gibbs samples (tables per pair, root customers per word, root tables per word)."""
    rng = np.random.default_rng(bucket.seed)
    restaurant = totals.strength + totals.discount * totals.tables.mean(axis=0)[bucket.context]
    unseen = (totals.root_strength + totals.root_discount * totals.root_tables.mean()) / (totals.words + 1)
    customers = np.bincount(bucket.word, np.minimum(bucket.count, 1), minlength=len(bucket.word_count))
    tables = np.minimum(customers, 1)
    for sweep in range(burn_in + samples):
        root = (customers - totals.root_discount * tables + unseen) / (totals.root_strength + totals.root_customers.mean())
        seated = draw_tables(bucket.count, restaurant * root[bucket.word], totals.discount, rng)
        customers = np.bincount(bucket.word, seated, minlength=len(customers)).astype(np.int64)
        tables = draw_tables(customers, np.full(len(customers), unseen), totals.root_discount, rng)
        if sweep >= burn_in:
            yield seated, customers, tables


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


#: Sums besides those per context: tokens, words, pairs and words seen once and twice.
_COUNTS = ["tokens", "words", "pairs_1", "pairs_2", "words_1", "words_2"]


def _sums(batches: Iterator[pa.RecordBatch], totals: Totals | None, burn_in: int, samples: int) -> Iterator[pa.RecordBatch]:
    """(name, sample, context, value) sums over a task's buckets."""
    per_context: dict[tuple[str, int], np.ndarray] = {}
    counts = np.zeros(len(_COUNTS))
    root = np.zeros((samples, 2))
    for row in _rows(batches):
        bucket = Bucket(row)
        drawn = (
            seatings(bucket, totals, burn_in, samples)
            if totals
            else [(s, np.bincount(bucket.word, s, len(bucket.word_count)), np.minimum(bucket.word_count, 1)) for s in [np.minimum(bucket.count, 1)]]
        )
        for sample, (seated, customers, tables) in enumerate(drawn):
            per_context["tables", sample] = per_context.get(("tables", sample), 0) + np.bincount(bucket.context, seated, CONTEXTS)
            root[sample] += customers.sum(), tables.sum()
        per_context["customers", 0] = per_context.get(("customers", 0), 0) + np.bincount(bucket.context, bucket.count, CONTEXTS)
        known = bucket.word_count[bucket.word_count > 0]
        spread = np.bincount(bucket.word, np.minimum(bucket.count, 1), len(bucket.word_count))
        counts += [known.sum(), len(known), *((bucket.count == k).sum() for k in (1, 2)), *((spread == k).sum() for k in (1, 2))]
    rows = [(name, sample, context, float(v)) for (name, sample), x in per_context.items() for context, v in enumerate(x) if v]
    rows += [(name, 0, 0, float(v)) for name, v in zip(_COUNTS, counts)]
    rows += [(name, s, 0, float(root[s, i])) for s in range(samples) for i, name in enumerate(("root_customers", "root_tables"))]
    yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["name", "sample", "context", "value"])


def _total(buckets: DataFrame, totals: Totals | None, burn_in: int, samples: int) -> Totals:
    """One pass over all buckets; the sums that reach Spark's driver have a fixed size."""
    rows = (
        buckets.mapInArrow(lambda b: _sums(b, totals, burn_in, samples), "name string, sample long, context long, value double")
        .groupBy("name", "sample", "context").agg(F.sum("value").alias("value")).toPandas()
    )
    one = {name: 0.0 for name in _COUNTS} | rows.groupby("name")["value"].sum().to_dict()
    table = lambda name, n: np.array([[*_dense(rows[(rows["name"] == name) & (rows["sample"] == s)])] for s in range(n)])
    discount = lambda name: float(np.clip(one[f"{name}_1"] / max(one[f"{name}_1"] + 2 * one[f"{name}_2"], 1), 0.1, 0.95))
    return Totals(
        customers=table("customers", 1)[0],
        tables=table("tables", samples),
        root_customers=table("root_customers", samples)[:, 0],
        root_tables=table("root_tables", samples)[:, 0],
        tokens=int(one["tokens"]),
        words=int(one["words"]),
        discount=totals.discount if totals else discount("pairs"),
        root_discount=totals.root_discount if totals else discount("words"),
    )


def _dense(rows) -> np.ndarray:
    out = np.zeros(CONTEXTS)
    out[rows["context"].to_numpy()] = rows["value"].to_numpy()
    return out


def _answers(batches: Iterator[pa.RecordBatch], seated_with: Totals, totals: Totals, burn_in: int, samples: int) -> Iterator[pa.RecordBatch]:
    """For each bucket and chunk, the documents' sums over the bucket's words."""
    for row in _rows(batches):
        bucket = Bucket(row)
        mean = np.zeros(len(bucket.word))
        for s, (seated, customers, tables) in enumerate(seatings(bucket, seated_with, burn_in, samples)):
            unseen = (totals.root_strength + totals.root_discount * totals.root_tables[s]) / (totals.words + 1)
            root = (customers - totals.root_discount * tables + unseen) / (totals.root_strength + totals.root_customers[s])
            new = totals.strength + totals.discount * totals.tables[s][bucket.context]
            whole = totals.strength + totals.customers[bucket.context]
            mean += (bucket.count - totals.discount * seated + new * root[bucket.word]) / whole
        score = np.log10(mean / samples)
        base = np.log10(bucket.word_count + 0.1)[bucket.word]
        known = (bucket.word_count > 0)[bucket.word]
        out = []
        for chunk, pair, owner in bucket.places():
            sums = [np.bincount(owner, x[pair]) for x in (score, base, known)]
            here = np.flatnonzero(np.bincount(owner))
            out.append((chunk, here.astype(np.uint16).tobytes(), *(x[here].tobytes() for x in sums[:2]), sums[2][here].astype(np.uint32).tobytes()))
        yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["chunk", "docs", "score", "base", "known"])


def _documents(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """One row per document of a chunk."""
    row = docs.to_pylist()[0]
    ids = np.frombuffer(row["words"], np.int64)
    sums = np.zeros((3, len(ids)))
    for batch in answers.to_batches():
        for one in batch.to_pylist():
            here = np.frombuffer(one["docs"], np.uint16)
            for i, (name, kind) in enumerate((("score", np.float64), ("base", np.float64), ("known", np.uint32))):
                sums[i, here] += np.frombuffer(one[name], kind)
    return pa.table(
        [ids, np.frombuffer(row["contexts"], np.uint8).astype(bool), np.frombuffer(row["sizes"], np.uint32).astype(np.int64),
         sums[2].astype(np.int64), sums[1], sums[0]],
        names=["id", "held_out", "n_tokens", "n_known", "base", "score"],
    )


def score_documents(
    docs: DataFrame, held_out: Column, id_column: str = "doc_id", passes: int = 2, burn_in: int = 2, samples: int = 3
) -> DataFrame:
    """Fit the model on the documents that are not ``held_out`` and score every document.

    Returns the id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 under word frequencies smoothed by 0.1) and score (log10 of the
    text's probability, predictive probabilities averaged over the last samples).
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text")
    )
    lists = "bucket long, chunk array<long>, words array<binary>, sizes array<binary>, contexts array<binary>, docs array<binary>"
    tokens = texts.mapInArrow(lambda b: _tokenize(b, buckets), _TOKENS_DDL).groupBy("bucket").applyInArrow(_gather, lists)
    gathered = stored(tokens, "tokens")
    words = gathered.where("bucket >= 0")
    before, totals = None, _total(words, None, 0, 1)
    for _ in range(passes):
        before, totals = totals, _total(words, totals, burn_in, samples)
    answers = words.mapInArrow(
        lambda b, before=before, totals=totals: _answers(b, before, totals, burn_in, samples),
        "chunk long, docs binary, score binary, base binary, known binary",
    )
    chunks = gathered.where("bucket < 0").select(
        F.explode(F.arrays_zip("chunk", "words", "sizes", "contexts")).alias("c")
    ).select("c.*")
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _documents, "id long, held_out boolean, n_tokens long, n_known long, base double, score double"
    )
    whole = float(np.log10(totals.tokens + 0.1 * (totals.words + 1)))
    return scored.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(whole)).alias("base_score"), "score",
    )
