"""Groups of near-equal items: MinHash bands, exact verification, connected components.

An item is a set of shingles, known by a 64-bit digest of its content, so exact copies
are one item from the start. The steps:

1. ``find_collisions`` reads the texts once. Tasks turn every item into band keys, which
   travel as arrays of numbers, each with the item's sketch. Long items share keys by chance,
   the more the larger the corpus is, so members of a key are compared by their sketches where
   they meet, and only near ones go on: as pairs, or as members where very many are near.
   Of each key a task sends a bounded number of members to one place, so a key that a third of
   all items carry reaches it a few times per task; the others go on as members.
2. ``link_items`` finds the components of all items whose exact similarity reaches the
   threshold. Each item is first compared with one partner, and members of crowded keys
   with randomly drawn hubs. Then the pairs between different components follow: one by one
   for small keys, and in blocks inside tasks for crowded ones. A second sketch of each item
   rules out pairs that are far apart, so only texts of likely pairs are read again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T
from rulegate.llm.components import connected_components
from rulegate.llm.tables import shuffle_partitions, stored

#: Keys that a task holds before it sorts them and passes them on.
HELD_KEYS = 2_000_000
#: Values that are hashed at once, so that they stay in the processor's cache.
BLOCK_VALUES = 1 << 15
#: Sketches of items at similarity 0.8 differ in 6.4 of 64 bits on average and in more than this once in a million.
MAX_SKETCH_BITS = 20
#: The same for both sketches together, 12.8 of 128 bits on average; more than this is seen once in 500 million.
MAX_BITS = 36

#: Hubs that an item is compared with in one round, nearest first. A group of near copies
#: whose members are often just below the threshold holds together by then.
HUBS = 6
#: Keys with more members than this are crowded: their members are compared in blocks.
CROWD = 8
#: Members of a key that one task sends to the others of that key; the rest go on without being compared there.
SENT = 64
#: Members of a crowded key that meet in one task, and near partners per member that are still compared one by one.
PART_ITEMS, FEW_PARTNERS = 4096, 4
#: Text of a crowded key that is compared in one piece.
KEY_BYTES = 1 << 20
#: Size of a block: items, bytes of text, and shingles that one matrix product covers.
BLOCK_ITEMS, BLOCK_BYTES, COLUMNS = 512, 1 << 23, 4096

Sets = Callable[[pa.RecordBatch, str], list[np.ndarray]]

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, 1024, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SALTS = _random.integers(0, 2**63, 1024, dtype=np.uint64) | np.uint64(1)

FACTS = ["a", "b", "c", "d", "e"]
#: Buckets from this number on hold facts.
FACT_BUCKET = 1 << 40
#: How items are called among the keys: by their first sketch and the low half of their id.
NAME = np.dtype([("sketch", "<u8"), ("low", "<u4")])


def minhash(values: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (items x bands) and sketches (items x 2) of items that begin at ``starts`` in 32-bit ``values``.

    Each of bands * rows multiplicative hash functions gives a minimum per item. A key
    mixes ``rows`` minima; the two 64-bit sketches hold one bit of each of the first 128.
    """
    low = np.empty((bands * rows, len(starts)), np.uint32)
    ends, at = np.r_[starts, len(values)], 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_VALUES, side="right")) - 1)
        part = values[ends[at] : ends[end]]
        hashed = np.empty_like(part)
        for number in range(len(low)):
            np.multiply(part, _FACTORS[number], out=hashed)
            np.minimum.reduceat(hashed, starts[at:end] - ends[at], out=low[number, at:end])
        at = end
    keys = np.repeat(_SALTS[:bands, None], len(starts), axis=1)
    for row in range(rows):
        keys = (keys ^ low[row::rows]) * _SALTS[512 + row]
        keys ^= keys >> np.uint64(29)
    sketch = np.zeros((len(starts), 2), np.uint64)
    for number, minima in enumerate(low[:128]):
        spread = (minima * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
        sketch[:, number // 64] |= spread << np.uint64(number % 64)
    return np.ascontiguousarray(T.mix(keys).T), sketch


def _split(target: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows (target, bytes of each column) for every distinct target."""
    order = np.argsort(target, kind="stable")
    target, columns = target[order], [c[order] for c in columns]
    cuts = np.r_[0, np.flatnonzero(target[1:] != target[:-1]) + 1, len(target)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield int(target[a]), *(c[a:b].tobytes() for c in columns)


def _scatter(keys: np.ndarray, sketches: np.ndarray, ids: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Rows (bucket, keys, names) of one task; a negative bucket holds the surplus of crowded keys."""
    ids, one = np.unique(ids, return_index=True)
    names = np.empty(len(ids), NAME)
    names["sketch"], names["low"] = sketches[one], ids & 0xFFFFFFFF
    keys = keys[one]
    full = ((keys % np.uint64(buckets)) << np.uint64(32) | keys >> np.uint64(32)).view(np.int64).ravel()
    order = np.argsort(full)
    full, names = full[order], names[order // keys.shape[1]]
    first = np.flatnonzero(np.r_[True, full[1:] != full[:-1]])
    surplus = np.arange(len(full)) - np.repeat(first, np.diff(np.r_[first, len(full)])) >= SENT
    if surplus.any():
        yield from _split(-1 - (names["low"][surplus] % buckets).astype(np.int64), full[surplus], names[surplus])
        full, names = full[~surplus], names[~surplus]
    cuts = np.searchsorted(full, np.arange(buckets + 1) << 32)
    for bucket in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[bucket], cuts[bucket + 1]
        yield int(bucket), full[a:b].astype(np.uint32).tobytes(), names[a:b].tobytes()


ROW = pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("names", pa.binary())])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ROW)], schema=ROW)


#: What a row of collisions is: a member (key, sketch, low) of a crowded key, a fact, or a pair (sketch, sketch, both lows).
MEMBER, FACT, PAIR = 0, 1, 2


def _near_partners(
    sketches: list[np.ndarray], limit: int, free: np.ndarray, component: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Which of some items have a near one in another component, and the pairs (free place, place) if they are few.

    Items are near if all their sketches together differ in at most ``limit`` bits.
    """
    size = len(component)
    pairs, partnered, total = [np.zeros((2, 0), np.int64)], np.zeros(size, bool), 0
    for at in range(0, len(free), 256):
        rows = free[at : at + 256]
        away = sum(np.bitwise_count(bits[rows, None] ^ bits) for bits in sketches)
        x, y = np.nonzero((away <= limit) & (component[rows, None] != component))
        partnered[rows[x]] = partnered[y] = True
        total += len(x)
        if total <= FEW_PARTNERS * size:
            pairs.append(np.stack([rows[x], y]))
    return partnered, np.concatenate(pairs, axis=1) if total <= FEW_PARTNERS * size else None


def _collide(keys: np.ndarray, names: np.ndarray, sender: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of near pairs (2 x pairs) in the order of names, and of members of keys that are left to compare.

    ``names`` are sorted by key and name, without repetitions; ``sender`` tells the keys that may have more members.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    bits, pairs, members = names["sketch"], [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)]
    whole = ~np.isin(keys[starts], sender)
    for size in range(2, CROWD + 1):
        own = starts[whole & (sizes == size)]
        for x, y in zip(*np.triu_indices(size, 1)):
            near = own[np.bitwise_count(bits[own + x] ^ bits[own + y]) <= MAX_SKETCH_BITS]
            pairs.append(np.stack([near + x, near + y]))
    for i in np.flatnonzero(~whole | (sizes > CROWD)):
        place = np.arange(sizes[i])
        if whole[i] and sizes[i] <= PART_ITEMS:
            partnered, near = _near_partners([bits[starts[i] : starts[i] + sizes[i]]], MAX_SKETCH_BITS, place, place)
            if near is not None:
                pairs.append(starts[i] + near[:, near[0] < near[1]])
                continue
            place = np.flatnonzero(partnered)
        members.append(starts[i] + place)
    return np.concatenate(pairs, axis=1), np.concatenate(members)


def _resolve(table: pa.Table) -> pa.Table:
    """Rows of one bucket as numbers: near pairs, members of crowded keys, and facts."""
    bucket = table.column("bucket")[0].as_py()
    rows = table.column("keys").to_pylist()
    keys = b"".join(rows)
    names = np.frombuffer(b"".join(table.column("names").to_pylist()), NAME)
    parts: list[tuple[int, list[np.ndarray]]] = []
    if bucket >= FACT_BUCKET:
        parts.append((FACT, list(np.frombuffer(keys, np.int64).reshape(-1, len(FACTS)).T)))
    elif bucket < 0:
        parts.append((MEMBER, [np.frombuffer(keys, np.int64), names["sketch"].view(np.int64), names["low"]]))
    else:
        keys = np.frombuffer(keys, np.uint32)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        order = order[np.r_[False, same] | np.r_[same, False]]  # most keys have one member
        sender = np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])[order]
        keys, names = keys[order], names[order]
        runs = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (sender[1:] != sender[:-1])][: len(keys)])
        full = keys[runs[np.diff(np.r_[runs, len(keys)]) >= SENT]]
        order = np.lexsort((names["low"], names["sketch"], keys))
        keys, names = keys[order], names[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])][: len(keys)]
        keys, names = keys[new], names[new]
        (x, y), members = _collide(keys, names, full)
        sketch, low = names["sketch"].view(np.int64), names["low"].astype(np.int64)
        parts.append((PAIR, [sketch[x], sketch[y], low[x] << 32 | low[y]]))
        parts.append((MEMBER, [(bucket << 32) | keys[members].astype(np.int64), sketch[members], low[members]]))
    kinds = np.concatenate([np.full(len(columns[0]), kind, np.int8) for kind, columns in parts])
    wide = [[*columns, *[np.zeros(len(columns[0]), np.int64)] * (len(FACTS) - len(columns))] for _, columns in parts]
    return pa.table([pa.array(kinds), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*wide))], names=["kind", *FACTS])


@dataclass(frozen=True)
class Collisions:
    """What the keys of all rows tell.

    ``pairs`` (x_sketch, x_low, y_sketch, y_low) of items that share a key and have near sketches, ``members``
    (key, sketch, low) of crowded keys, and the ``facts`` of all rows.
    """

    pairs: DataFrame
    members: DataFrame
    facts: DataFrame


def find_collisions(
    texts: DataFrame, describe: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]
) -> Collisions:
    """Items that share a band key, and the facts of all rows.

    ``describe`` turns a batch of texts into tuples of facts (rows of five 64-bit
    integers), band keys (items x bands), the items' first sketches and their ids.
    """
    buckets = 2 * shuffle_partitions(texts.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, turn = [], 0, 0
        for batch in batches:
            for facts, *items in describe(batch):
                if len(facts):
                    turn += 1
                    target = FACT_BUCKET + int(facts[0, 0] + turn) % buckets
                    yield _rows([(target, facts.astype(np.int64).tobytes(), b"")])
                if items[0].size:
                    parts.append(items)
                    held += items[0].size
                if held > HELD_KEYS:
                    yield _rows(list(_scatter(*map(np.concatenate, zip(*parts)), buckets)))
                    parts, held = [], 0
        if held:
            yield _rows(list(_scatter(*map(np.concatenate, zip(*parts)), buckets)))

    rows = texts.mapInArrow(scatter, "bucket long, keys binary, names binary")
    fields = ", ".join(f"{name} long" for name in FACTS)
    found = stored(rows.groupBy("bucket").applyInArrow(_resolve, f"kind byte, {fields}"), "collisions")
    first, second, third = F.col("a"), F.col("b"), F.col("c")
    low = third.bitwiseAND(0xFFFFFFFF)
    return Collisions(
        found.where(F.col("kind") == PAIR).select(
            first.alias("x_sketch"), F.shiftrightunsigned(third, 32).alias("x_low"), second.alias("y_sketch"), low.alias("y_low")
        ).distinct(),
        found.where(F.col("kind") == MEMBER).select(first.alias("key"), second.alias("sketch"), low.alias("low")),
        found.where(F.col("kind") == FACT).drop("kind"),
    )


def _near(x: str, y: str):
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= MAX_SKETCH_BITS


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each member with the nearest of the hubs drawn for its keys."""
    hubs = members.groupBy("key").agg(
        F.min_by(F.struct("id", "sketch"), F.xxhash64("id", "key")).alias("hub"), F.count("*").alias("n")
    )
    pairs = members.join(hubs.where("n > 1"), "key").where("id != hub.id").where(_near("sketch", "hub.sketch"))
    away = F.bit_count(F.col("sketch").bitwiseXOR(F.col("hub.sketch")))
    nearest = F.slice(F.array_sort(F.collect_set(F.struct(away.alias("away"), "hub.id"))), 1, HUBS)
    return pairs.groupBy("id").agg(nearest.alias("hubs")).select("id", F.explode("hubs.id").alias("hub"))


def _open_members(members: DataFrame) -> DataFrame:
    """Members of keys that hold several components, and whether they lie outside the largest one."""
    sizes = members.groupBy("key", "component").count()
    keys = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components")
    ).where("components > 1")
    return members.join(keys, "key").withColumn("loose", F.col("component") != F.col("main")).drop("main", "components")


def _candidates(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs (x, y) of items whose sketches together are close enough for linked items."""
    x, y = (items.select(*(F.col(c).alias(f"{side}_{c}") for c in ("id", "low", "sketch", "second"))) for side in "xy")
    away = F.bit_count(F.col("x_sketch").bitwiseXOR(F.col("y_sketch"))) + F.bit_count(F.col("x_second").bitwiseXOR(F.col("y_second")))
    near = pairs.join(x, ["x_sketch", "x_low"]).join(y, ["y_sketch", "y_low"]).where(away <= MAX_BITS)
    return near.select(F.least("x_id", "y_id").alias("x"), F.greatest("x_id", "y_id").alias("y"))


def _named(members: DataFrame, items: DataFrame) -> DataFrame:
    """(key, id, sketch, second) of members (key, sketch, low), which are joined once per item."""
    own = members.groupBy("sketch", "low").agg(F.collect_set("key").alias("keys"))
    return own.join(items, ["sketch", "low"]).select(F.explode("keys").alias("key"), "id", "sketch", "second")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose items are not in one group yet."""
    x = groups.select(F.col("node").alias("x"), F.col("component").alias("x_group"))
    y = groups.select(F.col("node").alias("y"), F.col("component").alias("y_group"))
    joined = pairs.join(x, "x", "left").join(y, "y", "left")
    return joined.where(~F.coalesce(F.col("x_group") == F.col("y_group"), F.lit(False))).select("x", "y")


def _pairs_of(near: DataFrame) -> DataFrame:
    return near.where("pair").select(F.col("key").alias("x"), F.col("id").alias("y")).distinct()


def link_items(
    collisions: Collisions, items: DataFrame, fetch: Callable[[DataFrame], DataFrame], sets: Sets, percent: int
) -> DataFrame:
    """(id, component) of the items that are linked with another one.

    ``items``: (id, sketch, second), one row per item; ``fetch`` gives (id, text) of the items
    whose ids it gets; ``sets`` gives the distinct shingles of each row's text, ascending.
    Items are linked if 100 * intersection >= percent * union of their sets.
    """
    items = items.withColumn("low", F.col("id").bitwiseAND(0xFFFFFFFF))
    pairs = _candidates(collisions.pairs, items)
    members = stored(_named(collisions.members, items), "members")
    crowded = not members.isEmpty()
    if crowded:
        sizes = members.groupBy("key").agg(F.count("*").alias("n"))
        sized = members.join(sizes, "key").withColumn("component", F.col("id")).withColumn("loose", F.lit(True))
        near = stored(near_members(sized.where(F.col("n") <= PART_ITEMS).drop("n")), "sifted")
        pairs = pairs.union(_pairs_of(near)).distinct()
        huge = sized.where(F.col("n") > PART_ITEMS).select("key", "id", "sketch", "second")
        members = stored(near.where("not pair").select("key", "id", "sketch", "second").union(huge), "crowds")
        crowded = not members.isEmpty()
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("x").alias("id")).union(pairs.select("y"))
    contents = stored(fetch((wanted.union(members.select("id")) if crowded else wanted).distinct()), "contents")

    first = pairs.groupBy(F.col("y").alias("id")).agg(F.min("x").alias("hub"))
    if crowded:
        first = first.union(_hub_pairs(members))
    first = first.select(F.least("id", "hub").alias("x"), F.greatest("id", "hub").alias("y")).distinct()
    first = stored(first, "first")
    groups = stored(connected_components(verified_pairs(first, contents, sets, percent).toDF("a", "b")), "groups")

    found = verified_pairs(stored(_apart(pairs, groups), "apart"), contents, sets, percent)
    if crowded:
        members = members.join(groups.withColumnRenamed("node", "id"), "id", "left")
        left = stored(_open_members(members.withColumn("component", F.coalesce("component", "id"))), "left")
        near = stored(near_members(left), "near")
        found = found.union(verified_pairs(stored(_pairs_of(near), "few"), contents, sets, percent))
        dense = near.where("not pair").drop("pair")
        if not dense.isEmpty():
            found = found.union(links_of_crowds(dense, contents, sets, percent))
    found = stored(found, "links")
    if not found.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(found))
    return groups.toDF("id", "component")


NEAR = pa.schema(
    [("pair", pa.bool_()), ("key", pa.int64()), ("id", pa.int64()), ("component", pa.int64()), ("loose", pa.bool_())]
    + [("sketch", pa.int64()), ("second", pa.int64())]
)


def _sift(table: pa.Table) -> pa.Table:
    """Near partners in other components, for every task of one bucket; see ``near_members``."""
    order = np.argsort(table.column("task").to_numpy(), kind="stable")
    task, ids, component, loose, *sketches = (
        table.column(c).to_numpy()[order] for c in ("task", "id", "component", "loose", "sketch", "second")
    )
    out = []
    cuts = np.r_[0, np.flatnonzero(task[1:] != task[:-1]) + 1, len(task)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        partnered, near = _near_partners(
            [s[a:b].view(np.uint64) for s in sketches], MAX_BITS, np.flatnonzero(loose[a:b]), component[a:b]
        )
        if near is None:
            kept = a + np.flatnonzero(partnered)
            out.append((np.zeros(len(kept), bool), task[kept], ids[kept], component[kept], loose[kept], *(s[kept] for s in sketches)))
        elif near.size:
            x, y = ids[a + near]
            no, zero = np.zeros(len(x), bool), np.zeros(len(x), np.int64)
            out.append((~no, np.minimum(x, y), np.maximum(x, y), zero, no, zero, zero))
    columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, f.type.to_pandas_dtype()) for f in NEAR]
    return pa.table([pa.array(c) for c in columns], schema=NEAR)


def near_members(members: DataFrame) -> DataFrame:
    """(pair, key, id, component, loose, sketch, second): what is left to compare in crowded keys, judged by sketches.

    ``members``: (key, id, component, loose, sketch, second). Where a key's members have few near
    partners outside their component, those pairs (key, id) are given, with ``pair`` true.
    Where they have many, the members that have one are given, to be compared in blocks.
    Keys with very many members are dealt into parts, and each two parts meet in one task.
    """
    parts = members.groupBy("key").agg(F.ceil(F.count("*") / PART_ITEMS).alias("parts"))
    dealt = members.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part"))
    )
    dealt = dealt.withColumn("other", F.explode(others)).select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "id", "component", "loose", "sketch", "second"
    )
    buckets = 4 * shuffle_partitions(members.sparkSession)
    grouped = dealt.groupBy(F.pmod("task", F.lit(buckets)))
    return grouped.applyInArrow(
        _sift, "pair boolean, key long, id long, component long, loose boolean, sketch long, second long"
    )


def links_of_crowds(members: DataFrame, contents: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """(x, y): links that join the components of crowded keys, found without a row per pair.

    ``members``: (key, id, component, loose). Of keys with the same members one is enough.
    Keys whose texts fit into a task's memory many times over are compared whole, those with
    the same smallest member in one task, which gets each text once. Larger keys are dealt into blocks.
    """
    own = members.groupBy("id").agg(F.first("component").alias("component"), F.collect_list(F.struct("key", "loose")).alias("own"))
    sized = own.join(contents.select("id", F.octet_length("text").alias("bytes")), "id").select("id", "component", "bytes", F.inline("own"))
    keys = sized.groupBy("key").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("all"), F.sum("bytes").alias("bytes"),
        F.min("id").alias("low"),
    )
    keys = stored(keys.groupBy("n", "all", "bytes").agg(F.min_by(F.struct("key", "low"), "key").alias("one")).select("one.*", "bytes"), "keys")
    kept = members.join(keys, "key")
    buckets = 4 * shuffle_partitions(members.sparkSession)
    small = stored(
        kept.where(F.col("bytes") <= KEY_BYTES).groupBy(F.pmod(F.xxhash64("low"), F.lit(buckets)).alias("task"), "id").agg(
            F.first("component").alias("component"), F.collect_list(F.struct("key", "loose")).alias("own")
        ),
        "small",
    )

    def compare(table: pa.Table) -> pa.Table:
        sets_of = [s for batch in table.select(["text"]).to_batches() for s in sets(batch, "text")]
        lists = table.column("own").combine_chunks()
        place, flat = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
        key, loose = (pc.struct_field(flat, [i]).to_numpy(zero_copy_only=False) for i in (0, 1))
        order = np.argsort(key, kind="stable")
        key, loose, place = key[order], loose[order], place[order]
        ids, component = (table.column(c).to_numpy() for c in ("id", "component"))
        cuts = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
        links = [np.zeros((0, 2), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            every = place[a:b]
            free = every[loose[a:b]]
            found = _joining_links([sets_of[i] for i in free], [sets_of[i] for i in every], component[free], component[every], percent)
            links.append(np.stack([ids[free[found[:, 0]]], ids[every[found[:, 1]]]], axis=1))
        x, y = np.concatenate(links).T
        return pa.table({"x": np.ascontiguousarray(x), "y": np.ascontiguousarray(y)})

    links = small.join(contents, "id").groupBy("task").applyInArrow(compare, "x long, y long")
    large = stored(kept.where(F.col("bytes") > KEY_BYTES).select("key", "id", "component", "loose"), "large")
    return links if large.isEmpty() else links.union(links_in_blocks(large, contents, sets, percent))


def links_in_blocks(members: DataFrame, contents: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """(x, y): links that join the components of crowded keys, found without a row per pair.

    ``members``: (key, id, component, loose). Items that share keys, directly or through
    one more item, get one label in most cases; the items of a label are dealt into blocks
    of bounded size, loose ones apart from the rest. A task compares two blocks that meet in a
    key, of which one at least is loose, so each text travels once per other block, not per pair.
    """
    labels = members.select("key", "id", F.col("id").alias("label"))
    for _ in range(2):
        lowest = labels.groupBy("key").agg(F.min("label").alias("low"))
        near = labels.join(lowest, "key").groupBy("id").agg(F.min("low").alias("label"), F.collect_list("key").alias("keys"))
        labels = near.select(F.explode("keys").alias("key"), "id", "label")
    loose = members.groupBy("id").agg(F.max("loose").alias("loose"), F.first("component").alias("component"))
    sized = near.join(loose, "id").join(contents.select("id", F.octet_length("text").alias("bytes")), "id")
    counts = sized.groupBy("label", "loose").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ITEMS, F.sum("bytes") / BLOCK_BYTES)).alias("blocks")
    )
    dealt = stored(
        sized.join(counts, ["label", "loose"]).select(
            "id", "component", "keys", F.struct("loose", "label", F.expr("pmod(xxhash64(id), blocks)").alias("part")).alias("block")
        ),
        "blocks",
    )
    meeting = dealt.select(F.explode("keys").alias("key"), "block").distinct()
    tasks = stored(
        meeting.where("block.loose").select("key", F.col("block").alias("x")).join(
            meeting.select("key", F.col("block").alias("y")), "key"
        ).where("NOT y.loose OR x <= y").select("x", "y").distinct(),
        "tasks",
    )
    items = dealt.select("id", "component", "block")
    sides = items.join(tasks, F.col("block") == F.col("x")).withColumn("side", F.lit(0)).union(
        items.join(tasks.where("x != y"), F.col("block") == F.col("y")).withColumn("side", F.lit(1))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, component, side = (table.column(c).to_numpy() for c in ("id", "component", "side"))
        own = [s for batch in table.select(["text"]).to_batches() for s in sets(batch, "text")]
        x = np.flatnonzero(side == 0)
        y = np.flatnonzero(side == 1) if side.any() else x  # a block is compared with itself
        found = _joining_links([own[i] for i in x], [own[i] for i in y], component[x], component[y], percent)
        return pa.table({"x": ids[x[found[:, 0]]], "y": ids[y[found[:, 1]]]})

    texts = sides.select("x", "y", "id", "component", "side").join(contents, "id")
    return texts.groupBy("x", "y").applyInArrow(compare, "x long, y long")


def shared_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of x with every set of y, as matrix products over their common values."""
    common = np.intersect1d(np.unique(np.concatenate(x)), np.unique(np.concatenate(y)), assume_unique=True)
    total = np.zeros((len(x), len(y)), np.float32)
    for at in range(0, len(common), COLUMNS):
        part = common[at : at + COLUMNS]
        sides = []
        for own in (x, y):
            ones = np.zeros((len(own), len(part)), np.float32)
            for row, values in enumerate(own):
                values = values[np.searchsorted(values, part[0]) : np.searchsorted(values, part[-1], side="right")]
                place = np.searchsorted(part, values)
                ones[row, place[part[place] == values]] = 1
            sides.append(ones)
        total += sides[0] @ sides[1].T
    return total


def _joining_links(x, y, x_component: np.ndarray, y_component: np.ndarray, percent: int) -> np.ndarray:
    """Rows (place in x, place in y) of links that suffice to join all linked components."""
    found: list[tuple[int, int]] = []
    if x and y:
        shared = shared_counts(x, y).astype(np.int64)
        sizes = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])
        near = 100 * shared >= percent * (sizes - shared)
        group = np.concatenate([x_component, y_component])
        for row in np.flatnonzero(near.any(axis=1)):
            linked = np.flatnonzero(near[row])
            joined, first = np.unique(group[len(x) + linked], return_index=True)
            new = joined != group[row]
            found.extend((row, linked[i]) for i in first[new])
            group[np.isin(group, joined[new])] = group[row]
    return np.array(found, np.int64).reshape(-1, 2)


def verified_pairs(pairs: DataFrame, contents: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """The pairs (x, y) whose sets have 100 * intersection >= percent * union.

    ``contents``: (id, text); ``sets`` gives each row's distinct shingles, ascending.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, bool)
            for row in range(0, batch.num_rows, 64):
                part = batch.slice(row, 64)
                for i, (a, b) in enumerate(zip(sets(part, "x_text"), sets(part, "y_text"))):
                    if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                        both = np.concatenate([a, b])
                        both.sort(kind="stable")
                        shared = int((both[1:] == both[:-1]).sum())
                        near[row + i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["x", "y"]).filter(pa.array(near))

    x = contents.select(F.col("id").alias("x"), F.col("text").alias("x_text"))
    y = contents.select(F.col("id").alias("y"), F.col("text").alias("y_text"))
    return pairs.join(x, "x").join(y, "y").select("x", "y", "x_text", "y_text").mapInArrow(compare, "x long, y long")
