"""Byte-pair encoding and decoding in batches: all words of a batch merge together, round by round."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

#: How byte-level vocabularies cut a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that two cuts at spaces would wrongly part.
LONG_GAP = regex.compile(r"\s (?!\S)")
#: Words kept with their ids by each Python worker. Frequent words come early, so the first ones stay.
KEPT_WORDS = 300_000
#: Characters encoded at a time, which bounds the memory of a Python worker whatever the batch; longer texts come alone.
PORTION = 1_000_000
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones themselves, the others from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary: encodes texts to ids and decodes them."""

    def __init__(self, definition: str):
        """``definition``: a tokenizer file's JSON, with the vocabulary, the merges in order, and added tokens."""
        loaded = json.loads(definition)
        vocabulary, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[x] for x in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        value = {x: b for b, x in enumerate(letters)}
        self.pieces = {i: bytes(value[x] for x in piece) for piece, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit numbers in a row. All words lie in one flat array of symbols.

        A round looks up each two neighbours among the sorted pairs, and joins
        in every word the neighbours of lowest rank; words without a pair are done.
        """
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = [(symbols[:0], word[:0])]
        while len(symbols):
            rank = np.full(len(symbols), _NEVER)
            inner = np.flatnonzero(word[1:] == word[:-1])
            pair = symbols[inner] << 32 | symbols[inner + 1]
            place = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank[inner] = np.where(self.keys[place] == pair, self.ranks[place], _NEVER)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(word)])
            if (least == _NEVER).any():
                going = np.repeat(least != _NEVER, lengths)
                done.append((symbols[~going], word[~going]))
                symbols, word, rank = symbols[going], word[going], rank[going]
                lengths, least = lengths[least != _NEVER], least[least != _NEVER]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(least, lengths)
            spots = np.flatnonzero(chosen)
            # Of overlapping equal pairs (a a a) every second one joins, from the left.
            run = np.cumsum(np.r_[True, np.diff(spots) != 1])
            begin = spots[np.r_[True, np.diff(run) != 0]][run - 1]
            spots = spots[(spots - begin) % 2 == 0]
            symbols[spots] = self.merged[rank[spots]]
            stay = np.ones(len(symbols), bool)
            stay[spots + 1] = False
            symbols, word = symbols[stay], word[stay]
        ids, word = (np.concatenate(x) for x in zip(*done))
        row = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [row[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, units: set[str]) -> dict[str, bytes]:
        """Ids, as 32-bit numbers in a row, of texts that no word crosses."""
        cut = {u: WORDS.findall(u) for u in units}
        words = list({w for found in cut.values() for w in found})
        ids = dict(zip(words, self.merge([w.encode() for w in words])))
        return {u: b"".join(map(ids.__getitem__, found)) for u, found in cut.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Special tokens written in a text become their ids."""
        cut = []
        for text in texts:
            parts = self.parts.split(text) if self.parts and any(s in text for s in self.special) else [text]
            cut.append([p if p in self.special else self._units(p) for p in parts])
        units = {u for parts in cut for p in parts if isinstance(p, list) for u in p}
        fresh = self._learn(units - self.known.keys())
        known = self.known
        if len(known) < KEPT_WORDS:
            known.update(fresh)
        else:
            known = Both(fresh, known)
        special = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        return [np.frombuffer(b"".join(b"".join(map(known.__getitem__, p)) if isinstance(p, list) else special[p] for p in parts), "<u4")
                for parts in cut]

    @staticmethod
    def _units(text: str) -> list[str]:
        """The text cut before single spaces, where words are always cut too; in long gaps they may not be."""
        if LONG_GAP.search(text):
            return WORDS.findall(text)
        first, *others = text.split(" ")
        return [first, *(" " + x for x in others)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Both(dict):
    """New words of a batch, and the kept ones."""

    def __init__(self, fresh: dict[str, bytes], kept: dict[str, bytes]):
        super().__init__(fresh)
        self.kept = kept

    def __missing__(self, unit: str) -> bytes:
        return self.kept[unit]


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``PORTION`` characters, null ones as empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= PORTION:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> BytePairs:
    """The vocabulary of a definition, built once in each Python worker."""
    return BytePairs(definition)


def share_definition(spark: SparkSession, file: str):
    """Broadcast a tokenizer file, which the driver reads; it has a few MB whatever the corpus."""
    with open(file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, definition) -> Column:
    """The ids of each whole text as array<int>; null counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [ids for texts in portions(batch) for ids in _vocabulary(definition.value).encode(texts)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, "<u4")]).astype(np.int32)))

    return ids(text)


def decode(ids: Column, definition) -> Column:
    """The text of each array of ids; null stays null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            decode_one = _vocabulary(definition.value).decode
            yield pa.array([decode_one(x.values.to_numpy()) if x.is_valid else None for x in batch], pa.string())

    return texts(ids)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and their decoded text, as counts and digests.

    ``tokenizers``: the folder with byte_bpe_50k.json, by default the one that TOKENIZER_DIR names.
    """
    definition = share_definition(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), definition).alias("ids"))
    return docs.withColumn("decoded", decode(F.col("ids"), definition)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
