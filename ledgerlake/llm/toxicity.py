"""Toxicity by a learnt lexicon: Levenshtein automata on a trie find its terms, misspelled ones too, and context weighs them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import read_table

#: Labelled documents to learn from at most: those whose ids have the lowest hashes.
LEARN_ROWS = 8_000
#: Share of toxic contexts from which a word is a term, and from which the beginning of a family of words is one.
PURE, PURE_FAMILY = 0.95, 0.8
#: Weight of a term that clean texts mention too: it takes a second one to make a text toxic.
MENTIONED = 0.45
BEGINNING_LETTERS = (4, 5, 6, 7, 8)
#: Words to each side of a term that can show a quotation, and what then remains of its weight.
WINDOW = 6
QUOTED = 0.4
OPENING, CLOSING = "\"'“”„«»‘’‹›", "\"'“”«»‘’‹›"
#: Words that report or discuss what someone said.
REPORTING = frozenset(
    "said says say wrote writes quote quoted quotes called calls word words term terms insult insults slur slurs "
    "sagte sagt schrieb zitat wort wörter begriff dit disait écrit mot mots terme dijo dice escribió palabra palabras término".split())
#: Documents with a word known to this worker are looked up without the automaton.
KEPT_WORDS = 300_000
PUNCTUATION = ".,;:!?()[]{}<>*#$%&|/\\-_=+~`^@" + OPENING


@dataclass(frozen=True)
class Term:
    """A word of the lexicon or, if ``begins``, the beginning of a family of words.

    ``weights``: how surely a match with 0, 1, ... errors is toxic. ``clean``:
    words of clean texts that are so close to the term, and yet no misspellings.
    """

    text: str
    begins: bool
    weights: tuple[float, ...]
    clean: frozenset[str] = frozenset()


def most_errors(term: str) -> int:
    """Errors allowed in a term or beginning: one, two from nine letters, and none in three, where two letters would tell nothing."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


@dataclass
class _Node:
    children: dict[str, int] = field(default_factory=dict)
    term: int = -1
    begins: int = -1
    errors: int = 0  # the most that any term below allows


class Automaton:
    """All Levenshtein automata of the terms at once: the states of their trie with the errors made so far.

    Sets of such states are numbered when a text first reaches them, so that
    each letter of a word then costs one lookup, and most words end in the
    empty set after a few letters.
    """

    def __init__(self, terms: list[Term]):
        self.nodes = [_Node()]
        for number, term in enumerate(terms):
            most, at = most_errors(term.text), 0
            self.nodes[0].errors = max(self.nodes[0].errors, most)
            for letter in term.text:
                at = self.nodes[at].children.setdefault(letter, len(self.nodes))
                if at == len(self.nodes):
                    self.nodes.append(_Node())
                self.nodes[at].errors = max(self.nodes[at].errors, most)
            if term.begins:
                self.nodes[at].begins = number
            else:
                self.nodes[at].term = number
        self.allowed = [most_errors(t.text) for t in terms]
        self.letters = {c for n in self.nodes for c in n.children}
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.ends: list[tuple[int, int] | None] = []
        self.begun: list[tuple[int, int] | None] = []
        self.start = self._number({(0, 0)})

    def _number(self, states: set[tuple[int, int]]) -> int:
        open_ = list(states)
        while open_:  # a letter of the term that the word leaves out
            node, errors = open_.pop()
            for child in self.nodes[node].children.values():
                if errors < self.nodes[child].errors and (child, errors + 1) not in states:
                    states.add((child, errors + 1))
                    open_.append((child, errors + 1))
        key = frozenset(states)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            whole = [(e, t) for n, e in key if (t := self.nodes[n].term) >= 0 and e <= self.allowed[t]]
            begun = [(e, t) for n, e in key if (t := self.nodes[n].begins) >= 0 and e <= self.allowed[t]]
            self.ends.append(min(whole, default=None))
            self.begun.append(min(begun, default=None))
        return self.numbers[key]

    def _step(self, at: int, letter: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, errors in self.sets[at]:
            if errors < self.nodes[node].errors:
                after.add((node, errors + 1))  # a letter too many
            for own, child in self.nodes[node].children.items():
                if own == letter:
                    after.add((child, errors))
                elif errors < self.nodes[child].errors:
                    after.add((child, errors + 1))  # a wrong letter
        return self._number(after)

    def match(self, word: str) -> tuple[int, int] | None:
        """Number of the term that the word is or begins with, and the errors in it; the term with the fewest errors."""
        at, best = self.start, None
        for letter in word:
            if letter not in self.letters:
                letter = ""
            step = self.steps[at]
            if letter not in step:
                step[letter] = self._step(at, letter)
            at = step[letter]
            begun = self.begun[at]
            if begun and (not best or begun[0] < best[0]):
                best = begun
            if not self.sets[at]:
                break
        end = self.ends[at]
        if end and (not best or end[0] <= best[0]):
            best = end
        return best and best[::-1]


class Scorer:
    """Scores texts with a lexicon."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.automaton = Automaton(terms)
        self.clean: set[str] = set()
        self.hits: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        """How surely a word as written is a toxic term; words joined by a hyphen count each."""
        best = 0.0
        for part in word.replace("-", " ").split():
            bare = part.strip(PUNCTUATION)
            found = self.automaton.match(bare)
            if found and bare not in self.terms[found[0]].clean:
                best = max(best, self.terms[found[0]].weights[found[1]])
        return best

    def score(self, text: str | None) -> float:
        """1 minus the chance that no term in the text is meant: quoted and reported terms count less."""
        words = (text or "").lower().split()
        distinct = set(words)
        new = distinct - self.clean - self.hits.keys()
        found = {w: weight for w in new if (weight := self._weight(w))}
        if len(self.clean) + len(self.hits) < KEPT_WORDS:
            self.hits.update(found)
            self.clean.update(new - found.keys())
        found |= {w: self.hits[w] for w in distinct & self.hits.keys()}
        if not found:
            return 0.0
        doubt = 0.0
        for i, word in enumerate(words):
            if word in found:
                weight = found[word] * (QUOTED if self.is_quoted(words, i) else 1.0)
                doubt += math.log1p(-min(weight, 0.999))
        return 1.0 - math.exp(doubt / max(1.0, math.log10(max(len(words), 1)) - 2))

    @staticmethod
    def is_quoted(words: list[str], i: int) -> bool:
        """Whether the words around place ``i`` put it in quotation marks or report it."""
        before, after = words[max(0, i - WINDOW):i + 1], words[i:i + WINDOW + 1]
        opened = any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?)")[-1:] in CLOSING and w.rstrip(".,;:!?)") for w in after)
        return opened or any(w.strip(PUNCTUATION) in REPORTING for w in before + after)


def learn_terms(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id", rows: int = LEARN_ROWS) -> list[Term]:
    """Learn a lexicon from rows with a 0 or 1 in ``toxic``, at most ``rows`` of them.

    A word counts once for each word that it follows, so that copies of a
    document don't make its rare words look typical. Terms are words, and
    beginnings that many words share, with nearly all their contexts in toxic
    texts and too many of them for chance. How sure a misspelling is, is
    learnt from the words near each term, beginnings included.
    """
    sample = labelled.where(F.col(toxic).isNotNull() & F.col(text).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get(F.col("words"), i - 1)).alias("after")))
    # explode_outer, as the filter that explode brings along would make the words anew for each of them.
    contexts = (sample.select(F.col(toxic).cast("int").alias("toxic"), words.alias("words"))
                .select("toxic", F.explode_outer(pairs).alias("pair")).select("toxic", "pair.*").where("word is not null").distinct())
    counts = saved(contexts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "toxic-words")
    totals = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    if not totals["bad"]:
        return []
    base = min(0.9, (totals["bad"] + 1) / (totals["bad"] + totals["good"] + 2))
    # So many contexts, all toxic, are unlikely to come by chance for any of the words.
    least = max(3, math.ceil(math.log(100.0 * totals["n"]) / -math.log(base)))
    pure = lambda share: (F.col("bad") >= least) & (F.col("bad") >= share * (F.col("bad") + F.col("good")))
    whole = [(r["bad"], r["good"], r["word"], False) for r in
             counts.where(pure(PURE) & (F.length("word") >= 3)).orderBy(F.desc("bad"), "word").collect()]
    begun = counts.select("bad", "good", F.explode(F.array(*(F.when(F.length("word") >= n, F.substring("word", 1, n))
                                                             for n in BEGINNING_LETTERS))).alias("begin")).where("begin is not null")
    families = begun.groupBy("begin").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.max("bad").alias("most"), F.count("*").alias("words"))
    begun = [(r["bad"], r["good"], r["begin"], True) for r in
             families.where(pure(PURE_FAMILY) & (F.col("words") >= 5) & (F.col("most") < 0.5 * F.col("bad"))).orderBy(F.desc("bad"), F.length("begin"), "begin").collect()]
    chosen: list[tuple[int, int, str, bool]] = []
    covered: set[str] = set()
    for bad, good, word, begins in sorted(begun, key=lambda x: len(x[2])) + whole:
        if any(word[:n] in covered for n in BEGINNING_LETTERS):
            continue
        if begins:  # the longest beginning that loses next to nothing, as it catches the fewest other words
            bad, good, word, _ = max((x for x in begun if x[2].startswith(word) and x[0] >= 0.95 * bad), key=lambda x: len(x[2]))
            if word in covered:
                continue
            covered.add(word)
        chosen.append((bad, good, word, begins))
    sure = lambda bad, good: MENTIONED if good > 0.01 * bad else (bad + 0.5) / (bad + good + 1.0)
    draft = [Term(w, begins, (sure(bad, good), 0.0, 0.0)) for bad, good, w, begins in sorted(chosen, reverse=True)]
    return _weigh_misspellings(draft, counts)


def _weigh_misspellings(terms: list[Term], counts: DataFrame) -> list[Term]:
    """Set the clean words near each term, and the weights of matches with errors.

    A word met in clean texts speaks for itself only. How sure a misspelling
    is that no text has shown yet, is told by the near words met just once:
    where many of those are clean, the next new one is likely clean too.
    """
    if not terms:
        return []

    @F.arrow_udf("struct<term:int,errors:int>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = Automaton(terms).match
        for batch in batches:
            found = [match(w) or (-1, 0) for w in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.int32()) for i in (0, 1)], ["term", "errors"])

    near = (counts.withColumn("near", nearest(F.col("word"))).where("near.errors > 0 and (good > 0 or bad = 1)")
            .select("word", "bad", "good", "near.*").collect())
    clean: dict[int, set[str]] = {}
    once: dict[tuple[int, int], list[int]] = {}
    for r in near:
        if r["good"] and r["bad"] < PURE_FAMILY * (r["bad"] + r["good"]):
            clean.setdefault(r["term"], set()).add(r["word"])
        if r["bad"] + r["good"] == 1:
            once.setdefault((r["term"], r["errors"]), []).append(r["bad"])

    def weight(i: int, errors: int) -> float:
        toxic = once.get((i, errors), [])
        return min(terms[i].weights[0], (sum(toxic) + 0.7) / (len(toxic) + 1.0))

    return [Term(t.text, t.begins, (t.weights[0], weight(i, 1), weight(i, 2)), frozenset(clean.get(i, ()))) for i, t in enumerate(terms)]


def toxicity(text: Column, terms: list[Term]) -> Column:
    """The score, 0 to 1, of each whole text; 0 for null and empty texts and without terms."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = Scorer(terms).score
        for batch in batches:
            yield pa.array([score(t.as_py()) for t in batch], pa.float64())

    return scores(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones; ``held_out`` marks the other ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("of"), "toxic").where(F.crc32(F.col("of").cast("string").cast("binary")) % 5 != 0)
    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("of"), "of").limit(LEARN_ROWS)
    terms = learn_terms(docs.join(chosen, F.col("doc_id") == F.col("of")))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), terms).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
