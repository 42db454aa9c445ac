"""Language identification by compression: a text belongs to the language whose sample compresses it best."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.groups import free_name
from ledgerlake.sources.tables import read_table

#: Texts sampled per language, and bytes of them that its dictionary holds at most.
SAMPLE_TEXTS = 200
DICTIONARY_BYTES = 30_000
#: A label with fewer distinct texts is taken for a slip.
LEAST_TEXTS = 2
#: Whole texts are compressed in pieces of this length, so that the dictionary, not the text itself, decides.
PIECE_BYTES = 1_024
#: A relative saving below this is too narrow to trust.
NARROW = 0.004
#: Labels whose samples compress each other nearly as well as themselves (en, eng) name one language; other languages add a sixth or more.
ALIKE = 0.05
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionaries by language, the most frequent first, from at most ``SAMPLE_TEXTS`` distinct texts of each.

    The texts with the lowest hashes are taken, so copies count once and a
    rerun takes the same. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
    distinct = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct(place).alias("n"))
                .orderBy(F.desc("rows"), "lang").collect()}
    if not distinct:
        return {}
    # Of hashes spread evenly over [0, 1), about four times the wanted texts lie below the share.
    share = F.create_map(*(F.lit(x) for k, n in distinct.items() for x in (k, min(1.0, 4 * SAMPLE_TEXTS / max(n, 1)))))
    some = rows.withColumn("place", place).where(F.col("place") < share[F.col("lang")]).groupBy("lang", "place").agg(F.first("text").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    texts: dict[str, list[bytes]] = {}
    for r in some.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).orderBy("lang", "rank").toLocalIterator():
        texts.setdefault(r["lang"], []).append(r["text"].lower().encode())
    return {k: _fitted(texts[k]) for k in distinct if len(texts.get(k, ())) >= LEAST_TEXTS}


def _fitted(texts: list[bytes]) -> bytes:
    """As much of each text as gives all of them an equal part of the dictionary.

    Where a part begins depends on the hash of its text, so that a header that
    many texts share doesn't fill the dictionary.
    """
    each = max(64, DICTIONARY_BYTES // len(texts))
    starts = (zlib.crc32(t) % (max(0, len(t) - each) + 1) for t in texts)
    return b"\n".join(t[i:i + each] for t, i in zip(texts, starts))[:DICTIONARY_BYTES]


def _packer(dictionary: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters.from_level(6, dict_size=len(dictionary), min_match=3)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress


def _pieces(raw: bytes) -> list[bytes]:
    return [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]


def languages_of(dictionaries: dict[str, bytes]) -> dict[str, str]:
    """For each label the first one that names the same language.

    The second half of each dictionary is compressed with the first half of its own and of the others.
    """
    halves = {k: (_packer(v[:len(v) // 2]), _pieces(v[len(v) // 2:])) for k, v in dictionaries.items()}
    size = lambda text, by: sum(len(halves[by][0](piece)) for piece in halves[text][1])
    same: dict[str, str] = {}
    for k in dictionaries:
        alike = lambda other: size(k, other) <= (1 + ALIKE) * size(k, k) and size(other, k) <= (1 + ALIKE) * size(other, other)
        same[k] = next((other for other in dict.fromkeys(same.values()) if alike(other)), k)
    return same


def identify(text: Column, dictionaries: dict[str, bytes], same: dict[str, str] | None = None) -> Column:
    """A struct of the best label and its ``score``, 1 minus the best compressed size over that of the next best language.

    ``und`` with score 0 stands for texts that are null or have no letter, and
    for all texts if no dictionary was learnt. Ties, as in texts of a
    word or two, go to the first dictionary. ``same`` tells which labels name
    one language (see ``languages_of``); by default each names its own.
    """
    labels = list(dictionaries)
    names = [(same or {}).get(k, k) for k in labels]

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packers = [_packer(dictionaries[k]) for k in labels]

        def best(text: str | None) -> tuple[str, float]:
            if not text or not packers or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            pieces = _pieces(text.lower().encode())
            sizes = sorted((sum(len(pack(p)) for p in pieces), k) for k, pack in enumerate(packers))
            least, first = sizes[0]
            return labels[first], next((1.0 - least / size for size, k in sizes if names[k] != names[first]), 1.0)

        for batch in batches:
            found = [best(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                             ["lang_pred", "score"])

    return guess(text)


def keep_known(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language is told by a clear margin, learnt from their own language labels."""
    dictionaries = learn_dictionaries(docs, text, lang)
    told = free_name(docs, "told")
    found = docs.withColumn(told, identify(F.col(text), dictionaries, languages_of(dictionaries)))
    return found.where((F.col(told)["lang_pred"] != UNKNOWN) & (F.col(told)["score"] >= NARROW)).drop(told)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    told = identify(F.col("text"), learn_dictionaries(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", told.alias("told")).select(
        "doc_id", "held_out", "told.*", (F.col("told.score") < NARROW).alias("narrow"))
