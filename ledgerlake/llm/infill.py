"""Fill-in-middle examples: documents cut at two random places and put together with the middle last."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

#: Bytes of text in one block of the index.
BLOCK = 256
#: Bytes of text indexed at a time, which bounds the memory of a Python worker; longer texts come alone.
PORTION = 4_000_000
PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def characters(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each code point."""
    return (data & 0xC0) != 0x80


def words(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each word; the white space after it belongs to it."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    return ~space & np.r_[True, space[:-1]]


def lines(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each line; the line break belongs to it."""
    return np.r_[True, data[:-1] == 10]


class Places:
    """How many marked bytes lie before each place of a text, and where the k-th one is.

    A Fenwick tree holds the marks of fixed blocks: entry i those of the last
    ``i & -i`` blocks before block i. All questions of a batch walk the tree together.
    """

    def __init__(self, marks: np.ndarray):
        self.marks = np.pad(marks, (0, -len(marks) % BLOCK + BLOCK)).reshape(-1, BLOCK)
        sums = np.r_[0, np.cumsum(self.marks.sum(1))]
        entry = np.arange(len(sums))
        self.tree = sums - sums[entry & (entry - 1)]

    def before(self, places: np.ndarray) -> np.ndarray:
        """Marks before each byte ``places``."""
        block, rest = np.divmod(places, BLOCK)
        total = (self.marks[block] & (np.arange(BLOCK) < rest[:, None])).sum(1)
        while block.any():
            total += self.tree[block]
            block = block & (block - 1)
        return total

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The byte of each mark, counted from 0: down the tree to its block, then within the block."""
        block, left = np.zeros(len(numbers), np.int64), numbers.copy()
        step = 1 << (len(self.tree) - 1).bit_length() - 1
        while step:
            ahead = np.minimum(block + step, len(self.tree) - 1)
            onward = (block + step < len(self.tree)) & (self.tree[ahead] <= left)
            left -= np.where(onward, self.tree[ahead], 0)
            block = np.where(onward, ahead, block)
            step >>= 1
        return block * BLOCK + np.argmax(np.cumsum(self.marks[block], 1) > left[:, None], 1)


def cut_texts(data: np.ndarray, ends: np.ndarray, draws: list[np.ndarray], units: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """Units of each text, and the code points before its lower and its higher cut.

    ``data``: UTF-8 of all texts in a row; ``ends``: where each begins, and the
    end. A text of n units is cut after ``draw % (n + 1)`` units, for two draws.
    """
    marks = np.r_[units(data), True]  # the end is marked too, as the place after the last unit
    marks[ends] = True
    of_units, of_points = Places(marks), Places(characters(data))
    first = of_units.before(ends)
    n = np.diff(first)
    cuts = np.sort([draw % (n + 1) for draw in draws], axis=0)
    begin = of_points.before(ends[:-1])
    return [n, *(of_points.before(of_units.find(first[:-1] + cut)) - begin for cut in cuts)]


def cuts(text: Column, draws: list[Column], units: Callable[[np.ndarray], np.ndarray] = characters) -> Column:
    """``units``, ``low`` and ``high`` of each text (see ``cut_texts``), cut by two columns of random numbers."""

    @F.arrow_udf("struct<units: long, low: long, high: long>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *drawn in batches:
            raw = texts.fill_null("").cast(pa.large_binary())
            _, offsets, data = raw.buffers()
            ends = np.frombuffer(offsets, np.int64)[raw.offset:raw.offset + len(raw) + 1]
            data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
            drawn = [d.to_numpy(zero_copy_only=False) for d in drawn]
            at, parts = 0, [[np.zeros(0, np.int64)] * 3]
            while at < len(raw):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + PORTION)) - 1)
                parts.append(cut_texts(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at], [d[at:to] for d in drawn], units))
                at = to
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(p), pa.int64()) for p in zip(*parts)], ["units", "low", "high"])

    return found(text, *draws)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", units: Callable[[np.ndarray], np.ndarray] = characters,
                   seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A text of ``n`` units is cut at two places, and its prefix, suffix and
    middle follow a sentinel each, in this order (psm) or with the suffix first
    (spm). Texts that are empty or hold a sentinel, and a share of the others,
    stay as they are (plain). ``seed`` and key decide everything, so another
    run gives the same examples, and rows that repeat a key are cut alike if
    equal. A null text counts as empty, a null key as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(key).alias("key_"), F.coalesce(text, F.lit("")).alias("text_"), F.array(*draw).alias("draw_"))
    body, draws = F.col("text_"), [F.col("draw_")[i] for i in range(4)]
    rows = rows.withColumn("cut_", cuts(body, draws[:2], units))
    low, high = F.col("cut_.low"), F.col("cut_.high")
    held = body == ""
    for sentinel in SENTINELS:
        held = held | body.contains(sentinel)
    form = (F.when(held | (draws[2] % 100 >= 100 - plain_percent), F.lit(PLAIN))
            .when(draws[3] % 100 < suffix_first_percent, F.lit(SUFFIX_FIRST)).otherwise(F.lit(PREFIX_FIRST)))
    part = lambda start, length: F.substring(body, (start + 1).cast("int"), length.cast("int"))
    prefix, middle, suffix = part(F.lit(0), low), part(low, high - low), part(high, F.length(body))
    prefix, middle, suffix = (F.concat(F.lit(s), p) for s, p in ((PREFIX, prefix), (MIDDLE, middle), (SUFFIX, suffix)))
    output = (F.when(F.col("form") == PLAIN, body).when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    cut = F.col("form") != PLAIN
    return rows.withColumn("form", form).select(F.col("key_").alias(key), F.col("cut_.units").alias("n"), "form", F.when(cut, low).alias("prefix_chars"),
                                                F.when(cut, high - low).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of this ``form`` was made from."""
    part = F.split(output, "|".join(SENTINELS))  # texts that hold a sentinel stay plain
    return (F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, with digests of the example and of the text rebuilt from it."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
        sha(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
