"""Quality rules: text measures and a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that it for was on are as with be at by this from or an have not which but his they you were",
    "de": "der die und das von den ist mit des im dem nicht ein eine auch für auf sich sie als zu er es an wie aus bei nach",
    "fr": "le la les et des en un une du est que dans qui pour par sur pas au plus ce il avec ne se sont",
    "es": "el los las que del por con una para como más su al lo no es son fue ha si pero",
}
ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words.split()})
#: Letters that none of these languages writes.
OTHER_LETTERS = r"[\p{L}&&[^\p{IsLatin}]]"

#: measure, least value, greatest value (None: no bound), fewest words from which the rule holds.
RULES = (
    ("mean_word_chars", 2.0, 15.0, 10),
    ("symbols_per_word", None, 0.1, 10),
    ("stop_word_share", 0.02, None, 50),
    ("dup_line_share", None, 0.5, 10),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that mentions ``value`` often and yet computes it once, wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many of the words lie in windows of five that occur twice or more."""
    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))))
    # Most texts end here. In the others, sorting puts equal windows side by side.
    repeated = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _let(F.array_sort(
        F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda order: _covered(_repeated_starts(order))))
    return F.coalesce(F.when(F.size(words) > WINDOW, _let(windows, repeated)), F.lit(0))


def _repeated_starts(order: Column) -> Column:
    """Places, ascending, of the windows that have an equal neighbour in ``order``."""
    same = lambda x, k: F.coalesce(F.get(order, k)["h"] == x["h"], F.lit(False))
    return F.array_sort(F.transform(F.filter(order, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))


def _covered(starts: Column) -> Column:
    """Words under windows of five that begin at the given ascending places."""
    none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, none, lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"),
                                                           i.alias("last")), lambda s: s["n"])


def _held(of: Column, rules, foreign: Column) -> Column:
    """One condition out of the table of thresholds. Stop words say nothing about ``foreign`` texts."""
    return reduce(and_, ((of["n_words"] < fewest) | of[measure].between(F.lit(float("-inf") if least is None else least),
                                                                       F.lit(float("inf") if most is None else most))
                         | (foreign if measure == "stop_word_share" else F.lit(False))
                         for measure, least, most, fewest in rules), F.lit(True))


def quality(text: Column, rules=RULES, lang: Column | None = None) -> Column:
    """A struct of the measures of a whole text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in
    repeated windows of five. ``kept``: not that, and within every rule of the
    table. A null text has no words and fails. Built-in expressions only.

    The rule on stop words holds for texts whose ``lang`` has some in
    ``STOP_WORDS`` and whose letters are mostly Latin; others, and those of
    unknown language, can't be judged by it.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(body, WHITE), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"), F.size(F.filter(w, lambda x: F.lower(x).isin(ALL_STOP_WORDS))).alias("stop_words"))
    of_lines = lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    counts = F.struct(_let(words, of_words).alias("w"), _let(lines, of_lines).alias("l"),
                      F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))

    def measures(c: Column) -> Column:
        per_word, per_line = F.greatest(c["w"]["n_words"], F.lit(1)), F.greatest(c["l"]["lines"], F.lit(1))
        return F.struct(
            c["w"]["n_words"].alias("n_words"), c["w"]["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            c["l"]["n_dup_lines"].alias("n_dup_lines"), c["w"]["n_repeat_words"].alias("n_repeat_words"),
            (c["w"]["word_chars"] / per_word).alias("mean_word_chars"), (c["n_symbols"] / per_word).alias("symbols_per_word"),
            (c["w"]["stop_words"] / per_word).alias("stop_word_share"), (c["l"]["n_dup_lines"] / per_line).alias("dup_line_share"))

    covered = F.lit(False) if lang is None else F.coalesce(lang.isin(list(STOP_WORDS)), F.lit(False))

    def judged(m: Column) -> Column:
        foreign = ~covered | (2 * F.regexp_count(body, F.lit(OTHER_LETTERS)) > m["word_chars"])
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & _held(m, rules, foreign)).alias("kept"))

    return _let(_let(counts, measures), judged)


def keep_good(docs: DataFrame, text: str = "text", rules=RULES, lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that no rule rejects; ``lang`` may be absent."""
    return docs.where(quality(F.col(text), rules, F.col(lang) if lang in docs.columns else None)["kept"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", quality(F.col("text"), lang=F.col("lang")).alias("q"))
    return docs.select("doc_id", *(f"q.measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                       "q.base_failed", "q.kept", *(f"q.measures.{m}" for m, *_ in RULES))
