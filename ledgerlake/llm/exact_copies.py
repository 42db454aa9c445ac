"""Exact de-duplication: a Bloom filter tells which texts may repeat, and only their rows are grouped."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.groups import free_name, join_groups
from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import read_table

#: Bits of the filter for each row: one unique text in seventy then passes for a possible repeat.
ROW_BITS = 16
#: The largest filter (256 MB), which every executor must hold. Beyond 500 million rows it lets more unique texts
#: through to the grouping, which stays exact.
MOST_BITS = 2**31
SEGMENT_BITS = 2**20
#: Hashes that a task notes at once.
NOTED = 2**20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _places(hashes: pa.Array, bits: int) -> list[np.ndarray]:
    """Two places in the filter for each hash."""
    h = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
    return [(h & np.uint64(bits - 1)).astype(np.int64), ((h >> np.uint64(64 - bits.bit_length() + 1)) & np.uint64(bits - 1)).astype(np.int64)]


def filter_bits(rows: int, most: int = MOST_BITS) -> int:
    """Size of the filter for so many rows, a power of two."""
    return min(most, max(SEGMENT_BITS, 1 << (ROW_BITS * rows - 1).bit_length()))


def repeated_filter(hashes: DataFrame, bits: int | None = None) -> np.ndarray:
    """First pass: a Bloom filter of the hashes that may occur more than once.

    ``hashes`` has one column of 64-bit hashes. Its size grows with their
    number unless ``bits`` is given. Each task notes which places its hashes
    set, segment by segment, once for each time up to two; a place noted twice
    in all has been set more often. Tasks need memory for their own hashes
    only, and merging needs it for one segment after another.
    """
    column = hashes.columns[0]
    bits = bits or filter_bits(hashes.count())
    segment = min(bits, SEGMENT_BITS)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0))
            if sum(map(len, held)) >= NOTED:
                yield noted(held)
                held = []
        if held:
            yield noted(held)

    def noted(held: list[pa.Array]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(_places(pa.concat_arrays(held), bits)), return_counts=True)
        places = np.repeat(found, np.minimum(times, 2))
        numbers, starts = np.unique(places // segment, return_index=True)
        parts = np.split((places % segment).astype("<u4"), starts[1:])
        return pa.RecordBatch.from_pydict({"segment": pa.array(numbers, pa.int32()),
                                           "places": pa.array([zlib.compress(p.tobytes(), 1) for p in parts], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, np.zeros(segment, np.uint8)
        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k != at:
                    if at is not None:
                        yield filled(at, counts)
                    at, counts = k, np.zeros(segment, np.uint8)
                places, times = np.unique(np.frombuffer(zlib.decompress(packed), "<u4"), return_counts=True)
                counts[places] = np.minimum(counts[places] + np.minimum(times, 2), 2)
        if at is not None:
            yield filled(at, counts)

    def filled(at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([at], pa.int32()), "places": pa.array([np.packbits(counts == 2).tobytes()], pa.binary())})

    schema = "segment int, places binary"
    merged = (hashes.select(column).mapInArrow(note, schema).repartition(min(bits // segment, 64), "segment")
              .sortWithinPartitions("segment").mapInArrow(merge, schema))
    found = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():  # bits / 8 bytes in all
        at = row["segment"] * segment // 8
        found[at:at + segment // 8] = np.frombuffer(row["places"], np.uint8)
    return found


def may_repeat(spark: SparkSession, hashes: Column, repeated: np.ndarray) -> Column:
    """Second pass: whether the filter holds a hash. Never false for a repeated one."""
    shared = spark.sparkContext.broadcast(repeated)
    bits = 8 * len(repeated)

    @F.arrow_udf("boolean")
    def held(hashes: pa.Array) -> pa.Array:
        filled = shared.value
        first, second = ((filled[p >> 3] >> (7 - (p & 7)).astype(np.uint8)) & 1 for p in _places(hashes, bits))
        return pa.array((first & second).astype(bool))

    return held(hashes)


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts that are equal but for the case of A-Z form a group; the row with
    the largest key stays, and of rows that repeat this key, one. A null key
    is the smallest. Texts are read once, for their digests; only digests that
    may repeat are shuffled.
    """
    body = normalised(F.col(text))
    digests = saved(docs.select(F.col(key).alias("id"), F.unhex(F.sha2(body.cast("binary"), 256)).alias("digest"))
                    .withColumn("row", F.monotonically_increasing_id()), "copies")
    spark = docs.sparkSession
    digests = digests.withColumn("hash", F.xxhash64("digest"))
    marked = digests.withColumn("again", may_repeat(spark, F.col("hash"), repeated_filter(digests.select("hash"))))
    single = marked.where(~F.col("again")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                  F.lit(True).alias("kept"), "digest")
    several = marked.where("again").select("id", "digest", "row")
    groups = saved(several.groupBy(F.col("digest").alias("of")).agg(F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("group_size")),
                   "copy-groups")
    grouped = join_groups(several, groups, "digest", "of", "group_size").select(
        "id", F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "digest")
    return single.unionByName(grouped).select(F.col("id").alias(key), "keep_id", "group_size", "kept",
                                              F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest key; all columns stay.

    Rows whose text surely occurs once pass straight through. Of the others,
    the best key of each text is found by digests alone, and then the rows
    that have it are fetched. Of rows that repeat both key and text one stays.
    """
    spark = docs.sparkSession
    hash_, again, digest, of, best_key = (free_name(docs, n) for n in ("hash", "again", "digest", "of", "best"))
    hashed = docs.withColumn(hash_, F.xxhash64(normalised(F.col(text))))
    marked = hashed.withColumn(again, may_repeat(spark, F.col(hash_), repeated_filter(hashed.select(hash_))))
    rows = marked.where(F.col(again)).withColumn(digest, F.unhex(F.sha2(normalised(F.col(text)).cast("binary"), 256)))
    best = saved(rows.groupBy(digest).agg(F.max(key).alias(best_key)), "best-copies").withColumnRenamed(digest, of)
    stay = rows.join(best, (F.col(digest) == F.col(of)) & rows[key].eqNullSafe(F.col(best_key)), "left_semi")
    return marked.where(~F.col(again)).select(*docs.columns).unionByName(stay.dropDuplicates([digest]).select(*docs.columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays."""
    return copy_groups(read_table(spark, tables_dir, "documents"))
