"""Near-duplicates by SimHash: fingerprints of word shingles, linked when few of their 64 bits differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.groups import join_groups
from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Bits of a fingerprint by block. Two fingerprints that differ in three bits agree in two whole blocks of the five at least.
BLOCKS = (13, 13, 13, 13, 12)
LANES = 64
#: Fingerprints of a bucket that one task compares; larger buckets are dealt to tasks as pairs of parts.
BUCKET_PART = 32_768
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW_BITS = np.uint64(0x0101010101010101)


def _hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of each shingle of a text; bytes.split() splits at just the six characters 0x20 and 0x09 to 0x0D."""
    tokens = (text or "").encode().lower().split()
    digest = xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return [digest(b" ".join(tokens), 42)] if tokens else []
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens])
    starts = (ends - [len(t) + 1 for t in tokens]).tolist()
    return [digest(joined[a:b], 42) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]


def fold(hashes: np.ndarray) -> int:
    """The number whose bits are 1 where over half the hashes have a 1.

    Eight counters of a byte each share a 64-bit word, so bits are counted
    eight at a time, in runs of 255 hashes that no byte overflows.
    """
    if not len(hashes):
        return 0
    runs = np.arange(0, len(hashes), 255)
    bits = 0
    for k in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(k)) & _LOW_BITS, runs)
        counts = packed.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        bits |= sum(1 << (8 * int(j) + k) for j in np.flatnonzero(2 * counts > len(hashes)))
    return bits


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a whole text as a long; 0 for null and for texts without a word."""

    @F.arrow_udf("long")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [fold(np.array(_hashes(t.as_py(), words), np.uint64)) for t in batch]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return of_text(text)


def _planes(rows: np.ndarray) -> np.ndarray:
    """Turn rows of 64 fingerprints into 64 bit planes: bit i of plane k is bit k of fingerprint i."""
    bits = np.unpackbits(rows.view(np.uint8).reshape(len(rows), LANES, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").reshape(len(rows), -1).view(np.uint64)


def _within(planes: np.ndarray, of: np.ndarray, query: np.ndarray, most: int) -> np.ndarray:
    """For pairs of a block and a fingerprint, the lanes of the block within ``most`` bits of the fingerprint.

    All 64 distances of a block are counted at once by adding each plane of
    differences to bitwise counters with carries; counts over ``most`` stick.
    Blocks of which all lanes are over are abandoned on the way.
    """
    found, live = np.zeros(len(of), np.uint64), np.arange(len(of))
    width = most.bit_length()
    counters, over = [np.zeros(len(of), np.uint64) for _ in range(width)], np.zeros(len(of), np.uint64)
    for k in range(64):
        carry = planes[of, k] ^ np.where((query >> np.uint64(k)) & np.uint64(1), _ONES, np.uint64(0))
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if most + 1 < 1 << width:  # counts between most and the next power of two
            over |= _above(counters, most)
        if k % 8 == 7:
            open_ = over != _ONES
            if not open_.all():
                live, of, query, over, counters = live[open_], of[open_], query[open_], over[open_], [c[open_] for c in counters]
            if not len(live):
                return found
    found[live] = ~over
    return found


def _above(counters: list[np.ndarray], most: int) -> np.ndarray:
    """Lanes whose count is over ``most``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ONES)
    for i in reversed(range(len(counters))):
        if most >> i & 1:
            equal = equal & counters[i]
        else:
            above, equal = above | (equal & counters[i]), equal & ~counters[i]
    return above


def _spanned(links: list[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links between ``n`` nodes as connect what ``links`` connect: each node to the least it reaches."""
    a, b = (np.concatenate([x[i] for x in links]) for i in (0, 1))
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            moved = np.flatnonzero(root != np.arange(n))
            return moved, root[moved]
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]


def bucket_links(buckets: np.ndarray, prints: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of a bucket that differ in at most ``most`` bits: each to the least it reaches.

    Buckets must lie together. Not every close pair is returned, but as many
    links as connect them all.
    """
    n = len(prints)
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[first, n])
    first, sizes = first[sizes > 1], sizes[sizes > 1]
    if not len(first):
        return prints[:0], prints[:0]
    # Cut the buckets into blocks of 64 lanes, then pair each block with itself and the later ones of its bucket.
    per = -(-sizes // LANES)
    bucket = np.repeat(np.arange(len(first)), per)
    rank = np.arange(len(bucket)) - np.repeat(np.cumsum(per) - per, per)
    start = first[bucket] + rank * LANES
    length = np.minimum(LANES, first[bucket] + sizes[bucket] - start)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, 4096 // int(per.max()))
    for lo in range(0, len(first), step):
        own = np.flatnonzero((bucket >= lo) & (bucket < lo + step))
        lanes = start[own, None] + np.arange(LANES)
        filled = np.arange(LANES) < length[own, None]
        planes = _planes(np.where(filled, prints[np.minimum(lanes, n - 1)], 0).astype(np.uint64))
        mask = np.packbits(filled, axis=1, bitorder="little").view(np.uint64).ravel()
        later = per[bucket[own]] - rank[own]
        for ahead in range(int(later.max())):
            block = np.flatnonzero(later > ahead)
            for q in range(int(length[own[block]].max())):
                asks = block[length[own[block]] > q]
                near = _within(planes, asks + ahead, prints[start[own[asks]] + q], most) & mask[asks + ahead]
                if ahead == 0:
                    near &= ~np.uint64((1 << (q + 1)) - 1 if q < 63 else int(_ONES))
                hit = np.flatnonzero(near)
                if len(hit):
                    row, lane = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                    found.append((start[own[asks[hit[row]]]] + q, start[own[asks[hit[row]] + ahead]] + lane))
                    if sum(len(a) for a, _ in found) > n + 1_000_000:  # keep links to the least only
                        found = [_spanned(found, n)]
    if not found:
        return prints[:0], prints[:0]
    a, b = _spanned(found, n)
    return prints[a], prints[b]


def _bucket_keys(prints: Column) -> Column:
    """One bucket for each two of the five blocks: the number of the two, then their bits."""
    shifts = [sum(BLOCKS[:i]) for i in range(len(BLOCKS))]
    block = lambda i: F.shiftrightunsigned(prints, shifts[i]).bitwiseAND(F.lit((1 << BLOCKS[i]) - 1))
    pairs = [(i, j) for i in range(len(BLOCKS)) for j in range(i)]
    return F.array(*(F.shiftleft(F.lit(n).cast("long"), 32).bitwiseOR(F.shiftleft(block(i), 13)).bitwiseOR(block(j))
                     for n, (i, j) in enumerate(pairs)))


def close_links(prints: DataFrame, part: int = BUCKET_PART) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) differing in at most three bits.

    Buckets with one member are left out before anything is compared. A
    bucket over ``part`` members is cut into parts, and each two parts are
    compared in a group of their own, so any bucket is compared completely.
    """
    rows = prints.select("print", F.explode(_bucket_keys(F.col("print"))).alias("bucket"))
    counts = saved(rows.groupBy(F.col("bucket").alias("of")).agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    parts = F.ceil(F.col("n") / part).cast("long")
    own = F.pmod(F.xxhash64("print"), parts)
    other = lambda k: F.when(parts == 1, F.lit(0).cast("long")).otherwise(F.least(own, k) * parts + F.greatest(own, k))
    dealt = (join_groups(rows, counts, "bucket", "of", "n")
             .withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), other)))
             .select("bucket", "pair", "print"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # a group ends where the next one begins
            if not batch.num_rows:
                continue
            if held and _ends(held[-1], batch):
                yield linked(held)
                held = []
            bucket, pair = (batch.column(i).to_numpy() for i in (0, 1))
            cuts = np.flatnonzero((bucket != bucket[-1]) | (pair != pair[-1]))
            if len(cuts):
                yield linked([*held, batch.slice(0, cuts[-1] + 1)])
                held = [batch.slice(cuts[-1] + 1)]
            else:
                held.append(batch)
        if held:
            yield linked(held)

    def linked(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        bucket, pair, found = (table.column(i).to_numpy() for i in range(3))
        group = np.cumsum(np.r_[0, (bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])])
        a, b = bucket_links(group, found.view(np.uint64))
        return pa.RecordBatch.from_pydict({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return dealt.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair").mapInArrow(compare, "a long, b long")


def _ends(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
    """Whether the last group of one batch doesn't go on in the next."""
    return any(before.column(i)[-1].as_py() != after.column(i)[0].as_py() for i in (0, 1))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``print`` and ``component_id``, the smallest key reachable by links, for each row of ``docs``.

    Equal texts have equal fingerprints, so only distinct fingerprints are
    compared. Empty and null texts share fingerprint 0 and are linked like
    others. A null key never names a component unless all its keys are null.
    """
    prints = saved(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("print")), "prints")
    firsts = saved(prints.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n")), "prints")
    roots = components(close_links(firsts))
    rooted = saved(firsts.join(roots, F.col("print") == F.col("node"), "left")
                   .select("print", "first", "n", F.coalesce("root", "print").alias("root")), "roots")
    named = rooted.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id"), F.count("*").alias("prints"))
    found = saved(join_groups(rooted, named, "root", "of", "prints").select(F.col("print").alias("own"), "component_id", "n"), "groups")
    return join_groups(prints, found, "print", "own", "n").select(F.col("id").alias(key), "print", "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest key.

    A key that repeats stays if any of its rows does; rows without a key stay.
    """
    groups = near_groups(docs, key, text, words).where(F.col(key).isNotNull())
    gone = (groups.groupBy(F.col(key).alias("gone_")).agg(F.max(F.col(key) == F.col("component_id")).alias("stays"))
            .where(~F.col("stays")).select("gone_"))
    return docs.join(gone, docs[key] == F.col("gone_"), "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
