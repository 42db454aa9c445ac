"""De-duplication of lines: which lines many documents share, as a bitmap of the lines that each document keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.exact_copies import LOWER, UPPER
from ledgerlake.llm.groups import join_groups
from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
#: Rows that stand for a line of any number of documents when its documents are counted.
SLICES = 4096


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(text: Column, least_chars: int = 1) -> Column:
    """A 64-bit hash of each line without outer blanks and with A-Z in lower case; null for lines shorter than ``least_chars``."""

    def hashed(line: Column) -> Column:
        line = F.trim(line, F.lit(BLANKS))
        return F.when(F.length(line) >= least_chars, F.xxhash64(line))

    return F.transform(lines(F.translate(text, UPPER, LOWER)), hashed)


def shared_lines(places: DataFrame, least_documents: int) -> DataFrame:
    """Lines of at least so many documents: ``of`` (hash), ``documents``, and ``first``, where the line comes first.

    ``places``: one row (hash, doc, version, place) for each line. A line is
    reduced to one row for each document and then for each slice of the
    documents, so a line in a third of all documents needs no task of its own.
    These rows are partitioned by ranges of hashes and sorted by document and
    place; the first of each hash is the line's first occurrence.
    """
    by_document = places.groupBy("hash", "doc").agg(F.min(F.struct("version", "place")).alias("at"))
    slices = by_document.groupBy("hash", F.pmod(F.xxhash64("doc"), F.lit(SLICES)).alias("slice")).agg(
        F.min(F.struct("doc", "at.version", "at.place")).alias("first"), F.count("*").alias("documents"))
    line = Window.partitionBy("hash")
    return (slices.repartitionByRange("hash").sortWithinPartitions("hash", "first")
            .withColumns({"number": F.row_number().over(line.orderBy("first")), "documents": F.sum("documents").over(line)})
            .where((F.col("number") == 1) & (F.col("documents") >= least_documents))
            .select(F.col("hash").alias("of"), "documents", "first"))


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", least_documents: int = 2, least_chars: int = 1,
                 keep_first: bool = True) -> DataFrame:
    """Which lines each document keeps: ``doc``, ``version`` (hash of the text), ``n_dropped`` and ``keep``.

    Lines that are equal without outer blanks and but for the case of A-Z, of
    ``least_chars`` code points or more, and found in ``least_documents`` or
    more documents, go; with ``keep_first`` the first one by key and place
    stays. ``keep`` has a (word, bits) pair for each 64 lines of which some go,
    with a bit set for each that stays. Documents that keep all lines have no
    row. Rows that share a key count as one document.
    """
    places = saved(docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(line_hashes(F.col(text), least_chars)).alias("place", "hash"))
                   .where("hash is not null"), "lines")
    shared = saved(shared_lines(places, least_documents), "shared-lines")
    gone = join_groups(places, shared, "hash", "of", "documents")
    if keep_first:
        gone = gone.where(~F.struct("doc", "version", "place").eqNullSafe(F.col("first")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64)
    words = gone.groupBy("doc", "version", F.floor(F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("gone"))
    return words.groupBy("doc", "version").agg(F.sum(F.bit_count("gone")).alias("n_dropped"),
                                               F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its ``keep`` bitmap has, joined again; all of them if it is null."""
    gap = lambda i: keep[i]["word"] - F.when(i == 0, 0).otherwise(keep[F.greatest(i - 1, F.lit(0))]["word"] + 1)
    full = F.flatten(F.transform(keep, lambda word, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(i)), F.array(word["bits"]))))
    held = lambda bits, i: F.coalesce(F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    kept = lambda bits: F.array_join(F.filter(lines(text), lambda line, i: held(bits, i)), "\n")
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.transform(F.array(full), kept)[0])  # builds the bitmap once


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` without lines that documents share (see ``keep_bitmaps``), and with ``n_dropped``, the lines lost.

    All rows and columns stay but for a column of that name. Null texts become empty.
    """
    keep = keep_bitmaps(docs, key, text, **limits)
    same = docs[key].eqNullSafe(keep["doc"]) & (F.xxhash64(docs[text]) == keep["version"])
    return docs.join(keep, same, "left").select(
        *((kept_text(docs[text], keep["keep"]) if c == text else docs[c]).alias(c) for c in docs.columns if c != "n_dropped"),
        F.coalesce(keep["n_dropped"], F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str, least_documents: int = 10) -> DataFrame:
    """Lines of every document, how many of them go since ten documents or more have them, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.size(lines(F.col("text"))).cast("long").alias("n_lines"))
    return drop_shared_lines(docs, least_documents=least_documents, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
