"""Pack documents into training sequences without padding: pieces whose lengths are powers of two."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import byte_letters, portions, share_definition
from ledgerlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END = 1
#: Words kept with their ids by each Python worker. Frequent words come early, so the first ones stay.
KEPT_WORDS = 300_000


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths that add up to ``tokens``: as many of the longest as fit, then the powers of two in the rest, falling."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


#: How the tokenizer cuts a lower-case text; white space is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Up to here characters have no combining forms, and lower case and classes are those of the tokenizer.
LATIN_END = "\u0250"


class WordIds:
    """Ids of texts by a tokenizer of lower-case words, which have the same ids wherever they stand.

    Each distinct word goes to the tokenizers library once. Plain Latin words
    are cut into pieces here and go to its merging model alone, which takes a
    fourth of the time; all others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            plain = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(plain)]).tobytes()
            if len(self.pieces) < KEPT_WORDS:
                self.pieces[piece] = ids
        return ids

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        ids, others = {}, []
        for word in words:
            if word.isascii() and word.isalpha():
                ids[word] = self._piece(word.lower())
            elif word[-1] in ".,;:!?" and word.isascii() and word[:-1].isalpha():
                ids[word] = self._piece(word[:-1].lower()) + self._piece(word[-1])
            elif word.isprintable() and max(word) < LATIN_END and "<|" not in word:
                ids[word] = b"".join(map(self._piece, PIECES.findall(word.lower())))
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, found))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit little-endian numbers in a row."""
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.known
        fresh = self._learn(set().union(*cut) - known.keys())
        known.update(fresh)
        ids = [b"".join(map(known.__getitem__, words)) for words in cut]
        if len(known) > KEPT_WORDS:
            for word in fresh:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    return WordIds(definition)


def pack(docs: DataFrame, definition, key: str = "doc_id", text: str = "text", longest: int = SEQUENCE_TOKENS, end: int = END) -> DataFrame:
    """Training sequences of all ``docs``: each document's ids and an end token, cut at powers of two.

    Every piece fills a sequence of its own length, so sequences hold no
    padding and cross no document; ``length`` is the bucket from which a
    training job draws batches of equal shape. ``ids`` are 32-bit little-endian
    numbers. A null text is empty and gives a sequence with the end token.
    Rows that repeat are packed each. ``definition``: a broadcast tokenizer
    file, of a tokenizer that drops white space.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    last = np.array([end], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(definition.value)
        for batch in batches:
            row, start, length, ids, total = [], [], [], [], []
            for i, found in enumerate(x for texts in portions(batch.column(1)) for x in encoder.encode(texts)):
                whole, at = found + last, 0
                for n in piece_lengths(len(whole) // 4, longest):
                    row.append(i)
                    start.append(at)
                    length.append(n)
                    ids.append(whole[4 * at:4 * (at + n)])
                    total.append(len(whole) // 4)
                    at += n
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                              pa.array(ids, pa.binary()), pa.array(total, pa.int64())], names)

    names = ["key_", "start", "length", "ids", "doc_tokens"]
    rows = docs.select(F.col(key).alias("key_"), F.col(text).alias("text_"))
    cut = rows.mapInArrow(pieces, f"key_ {rows.schema['key_'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long")
    return cut.select(F.col("key_").alias(key), "start", "length", "ids", "doc_tokens",
                      F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def pack_words(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` packed with word_bpe_49k.json of the folder ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    return pack(docs, share_definition(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, each with its sequence and a checksum of its ids."""
    return pack_words(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
