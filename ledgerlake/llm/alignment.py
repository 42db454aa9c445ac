"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import byte_letters, portions
from ledgerlake.llm.groups import join_groups
from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import read_table

#: Words kept with their alignment by each Python worker, and the longest of them.
KEPT_WORDS, KEPT_CHARS = 300_000, 64
#: Where both tokenizers cut a text that begins with a space: before the spaces of each word.
WORDS = regex.compile(r" +[^ ]*")
#: White space at which one of them may not: spaces at the end, and gaps that go on after another kind of white space.
GAPS = regex.compile(r" $|[^\S ] +(?!\S)")
#: The most frequent pairs of ids, whose counts are broadcast; those of all others are joined.
FREQUENT_PAIRS = 200_000


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Groups and links of two ways to cut one text, each given by where its tokens end.

    A group ends where a token of both ends; it is told by the number of
    tokens up to there on each side. A link is a pair of tokens that overlap.
    """
    index_a, index_b = dict(zip(ends_a, range(1, len(ends_a) + 1))), dict(zip(ends_b, range(1, len(ends_b) + 1)))
    groups = [(index_a[end], index_b[end]) for end in sorted(index_a.keys() & index_b.keys())]
    links, i, j = [], 0, 0
    for last_a, last_b in groups:
        while i < last_a:
            links.append((i, j))
            if last_a - i == 1:  # the last token of a side overlaps all that the other has left
                links += [(i, k) for k in range(j + 1, last_b)]
                break
            a, b = ends_a[i], ends_b[j]
            i, j = i + (a < b), j + (b < a)
        i, j = last_a, last_b
    return groups, links


class Aligner:
    """Aligns a byte-level tokenizer with a piece tokenizer that puts a space before a text.

    Both cut texts before the spaces of a word, so each distinct word is
    aligned once; texts with other white space around spaces are aligned whole.
    """

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        value = {x: b for b, x in enumerate(byte_letters())}
        self.bytes_a = {i: bytes(map(value.__getitem__, token)) for token, i in self.a.get_vocab().items() if all(x in value for x in token)}
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.told = [str(i) for i in range(max(*self.bytes_a, len(self.bytes_b)) + 1)]
        self.known: dict[str, tuple[str, bytes, int]] = {}

    def _learn(self, words: list[str]) -> Iterator[tuple[str, bytes, int]]:
        """Of each word the groups, the linked pairs of ids as 64-bit numbers in a row, and the tokens of A plus 2^32 times those of B.

        A word of which a side has other bytes has no tokens.
        """
        bytes_a, bytes_b, told = self.bytes_a, self.bytes_b, self.told
        for word, encoded, b in zip(words, self.a.encode_batch_fast(words, add_special_tokens=False), self.b.encode([w[1:] for w in words], num_threads=1)):
            a, raw = encoded.ids, word.encode()
            parts_a, parts_b = [bytes_a[i] for i in a], [bytes_b[i] for i in b]
            if b"".join(parts_a) != raw or b"".join(parts_b) != raw:
                yield "", b"", 0
                continue
            groups, links = align(list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b))))
            told_a, told_b = [told[i] for i in a], [told[i] for i in b]
            parts, i, j = [], 0, 0
            for m, n in groups:
                parts.append(",".join(told_a[i:m]) + "|" + ",".join(told_b[j:n]))
                i, j = m, n
            yield ";".join(parts), array("q", [a[i] << 32 | b[j] for i, j in links]).tobytes(), len(a) | len(b) << 32

    def texts(self, texts: list[str]) -> list[tuple[str, np.ndarray, int, int]]:
        """Groups, linked pairs, and the number of tokens of A and of B of each text."""
        cut = [[" " + t] if GAPS.search(" " + t) else WORDS.findall(" " + t) for t in texts]
        known, found = self.known, []
        fresh = list({w for words in cut for w in words} - known.keys())
        known.update(zip(fresh, self._learn(fresh)))
        for text, words in zip(texts, cut):
            groups, links, sizes = zip(*map(known.__getitem__, words))
            if text and 0 not in sizes:
                tokens = sum(sizes)
                found.append((";".join(groups), np.frombuffer(b"".join(links), np.int64), tokens & 0xFFFFFFFF, tokens >> 32))
            else:
                found.append(("", np.zeros(0, np.int64), 0, 0))
        full = len(known) > KEPT_WORDS
        for word in fresh:
            if full or len(word) > KEPT_CHARS:
                del known[word]
        return found


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    return Aligner(definition, model)


def aligned(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``n_links``, ``pairs`` and ``times``.

    ``definition`` is a byte-level tokenizer's file (A), ``model`` a piece
    tokenizer's (B). ``groups`` lists the ids of both that cover the same
    text, as ``a1,a2|b1;a3|b2,b3``. ``pairs`` has each linked pair of ids once,
    as A's id times 2^32 plus B's, and ``times`` how often it is linked.
    Special tokens written in a text are plain text. Texts that are null or
    empty, or that a tokenizer changes, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # a few MB whatever the corpus

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            at = 0
            for texts in portions(batch.column(1)):
                groups, links, *sizes = zip(*aligner.texts(texts))
                pairs, times = zip(*(np.unique(x, return_counts=True) for x in links))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                columns = [batch.column(0).slice(at, len(texts)), *(pa.array(n, pa.int64()) for n in sizes),
                           pa.array([g.count(";") + 1 if g else 0 for g in groups], pa.int64()), pa.array(groups, pa.string()),
                           pa.array([len(x) for x in links], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs), pa.int64())),
                           pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times), pa.int32()))]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key_", "n_a", "n_b", "n_groups", "groups", "n_links", "pairs", "times"]
    own = docs.select(F.col(key).alias("key_"), F.col(text).alias("text_"))
    return own.mapInArrow(rows, f"key_ {own.schema['key_'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, "
                                "n_links long, pairs array<long>, times array<int>").withColumnRenamed("key_", key)


def pair_counts(rows: DataFrame) -> DataFrame:
    """How many ``documents`` have each pair (``of``) linked, and whether no pair with the same id of A has more (``best``)."""
    counts = saved(rows.select(F.explode("pairs").alias("of")).groupBy("of").agg(F.count("*").alias("documents")), "pairs")
    id_a = F.shiftright("of", 32)
    most = counts.groupBy(id_a.alias("a")).agg(F.max("documents").alias("most"))  # a row for each id of A at most
    return counts.join(F.broadcast(most), id_a == F.col("a")).select("of", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_pair_counts(rows: DataFrame) -> DataFrame:
    """Result rows of ``aligned`` with ``n_best`` and ``count_sum`` instead of their pairs.

    ``count_sum`` adds up, over all links, the number of rows that have the
    link's pair; ``n_best`` counts links whose pair is the one that most rows have for
    its id of A. Each row counts, repeated ones too.
    """
    rows = saved(rows.withColumn("row_", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row_", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row_", "link.pairs", "link.times")
    counted = join_groups(links, saved(pair_counts(rows), "pair-counts"), "pairs", "of", "documents", FREQUENT_PAIRS)
    sums = counted.groupBy(F.col("row_").alias("of_")).agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("best_"),
                                                          F.sum(F.col("documents") * F.col("times")).alias("sum_"))
    return rows.join(sums, F.col("row_") == F.col("of_"), "left").select(
        *(c for c in rows.columns if c not in ("row_", "pairs", "times")), F.coalesce("best_", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("sum_", F.lit(0)).cast("long").alias("count_sum"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, and how common the matches are.

    ``tokenizers``: the folder with byte_bpe_50k.json and piece_bpe_32k.model, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        rows = aligned(read_table(spark, tables_dir, "documents"), a.read(), b.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return with_pair_counts(rows.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
