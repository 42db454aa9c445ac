"""Fill-in-middle, shared lines and token alignment against brute force, on rows made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import alignment, infill, line_copies
from ledgerlake.llm.bpe import byte_letters

from .conftest import ODD

BLANKS = " \t\n\r\x0b\x0c"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- fill-in-middle


def _infilled(key, text):
    text, n = text or "", len(text or "")
    digest = sha(f"1:{'' if key is None else key}")
    a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    spm = d % 100 < 20
    return n, "spm" if spm else "psm", low, high - low, suffix + prefix + middle if spm else prefix + suffix + middle


def test_fill_in_middle_equals_slicing(documents):
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab \né€😀<PSM>", k=draw.choice((0, 1, 2, 5, 255, 256, 257, 3000)))) for _ in range(300)]
    rows = [*ODD, *enumerate(texts, 100), (900, "x<M>y"), (901, "<<P"), (902, "é" * 300_000)]
    found = infill.fill_in_middle(documents(rows)).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert collections.Counter((r.doc_id, *r[1:6]) for r in found) == collections.Counter((k, *_infilled(k, t)) for k, t in rows)
    assert collections.Counter((r.doc_id, r.back) for r in found) == collections.Counter((k, t or "") for k, t in rows)


def test_fill_in_middle_cuts_between_words_or_lines(documents):
    text = "one two\nthree  é four\n\nfive"
    for units, parts in ((infill.words, ["one ", "two\n", "three  ", "é ", "four\n\n", "five"]), (infill.lines, text.splitlines(keepends=True))):
        borders = {len("".join(parts[:i])) for i in range(len(parts) + 1)}
        rows = infill.fill_in_middle(documents([(i, text) for i in range(60)]), units=units, plain_percent=0).collect()
        assert {r.n for r in rows} == {len(parts)}
        assert {r.prefix_chars for r in rows} | {r.prefix_chars + r.middle_chars for r in rows} == borders


def test_places_walk_the_tree_to_every_mark():
    marks = np.random.default_rng(5).random(infill.BLOCK * 37 + 11) < 0.03
    places = infill.Places(marks)
    assert (places.find(np.arange(marks.sum())) == np.flatnonzero(marks)).all()
    assert (places.before(np.arange(len(marks))) == np.cumsum(marks) - marks).all()


# ---------------------------------------------------------------- shared lines


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def _without_shared(rows, least, chars, keep_first):
    documents = collections.defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= chars:
                documents[_key(line)].add(key)
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            shared = len(documents[_key(line)]) >= least
            if not shared or (keep_first and _key(line) not in seen):
                kept.append(line)
            seen.add(_key(line))
        out.append((key, "\n".join(kept), len((text or "").split("\n")) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("least, chars, keep_first", [(3, 1, False), (2, 1, True), (2, 4, False)])
def test_shared_lines_equal_brute_force(documents, least, chars, keep_first):
    draw = random.Random(7)
    pool = ["", " ", "Shared line", " shared LINE\t", "É", "é", *(f"line {i}" for i in range(150))]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.choice((1, 2, 5, 30, 64, 65, 200))))) for i in range(60)] + [(77, None), (78, ""), (79, "\n"), (80, "hot")]
    rows += [(100 + i, f"hot\nown {i}") for i in range(40)]
    found = line_copies.drop_shared_lines(documents(rows).repartition(5), least_documents=least, least_chars=chars, keep_first=keep_first)
    assert found.columns == [*documents([]).columns, "n_dropped"]
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in found.collect()) == _without_shared(rows, least, chars, keep_first)


def test_shared_lines_of_odd_rows(spark, documents, odd):
    found = line_copies.drop_shared_lines(odd.withColumns({"doc": F.lit(1), "keep": F.lit("k"), "n_dropped": F.lit("old")}))
    assert found.count() == len(ODD) and "n_dropped" in found.columns and dict(found.dtypes)["n_dropped"] == "bigint"
    lines = {(r.doc_id, r.text) for r in found.collect()}
    assert {(4, "One line"), (5, ""), (None, "no id"), (1, "")} <= lines  # both rows of document 4 keep its first occurrence
    assert line_copies.drop_shared_lines(documents([])).count() == 0


# ---------------------------------------------------------------- alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def _aligned(a, b, text):
    """Tokens of both sides as (id, start, end), by the whole text at once; none if the bytes differ."""
    value = {x: i for i, x in enumerate(byte_letters())}
    side_a = [(i, bytes(value[x] for x in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    side_b = [(i, piece(i)) for i in b.encode(text)]
    if not text or not b"".join(x for _, x in side_a) == b"".join(x for _, x in side_b) == (" " + text).encode():
        return [], []
    spans = []
    for side in (side_a, side_b):
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        spans.append([(i, end - len(x), end) for (i, x), end in zip(side, ends)])
    return spans


def test_alignment_equals_comparing_all_tokens(documents, tokenizers):
    a, b = Tokenizer.from_str(tokenizers[0]), SentencePieceProcessor(model_proto=tokenizers[1])
    a.encode_special_tokens = True
    draw = random.Random(11)
    parts = ["the ", "unbelievable", " ", "  ", "\n", "\t", "été", "漢字", "😀", "don't", "12345", "<|endoftext|>", "<s>", " ", "Straße ", "x", "▁"]
    texts = ["".join(draw.choices(parts[:-1], k=draw.choice((1, 3, 12)))) for _ in range(250)] + ["a▁b", "plain words only here", "\n  x", "x \n y", " "]
    rows = [*((k, t) for k, t in ODD if k != 7), *enumerate(texts, 100), (900, "word " * 3000 + "end")]
    spans = [_aligned(a, b, t or "") for _, t in rows]
    linked = [[(i, j) for i, s, e in x for j, p, q in y if max(s, p) < min(e, q)] if len(x) < 2000 else
              [(i, j) for (i, s, e), (j, p, q) in zip(x, y) if (s, e) == (p, q)] for x, y in spans]
    documents_of = collections.Counter(pair for links in linked for pair in set(links))
    most = collections.Counter()
    for (i, _), n in documents_of.items():
        most[i] = max(most[i], n)
    want = collections.Counter()
    for (key, _), (x, y), links in zip(rows, spans, linked):
        groups, i, j = [], 0, 0
        for end in sorted({e for *_, e in x} & {e for *_, e in y}):
            m, n = next(k for k, t in enumerate(x) if t[2] == end) + 1, next(k for k, t in enumerate(y) if t[2] == end) + 1
            groups.append(",".join(str(t[0]) for t in x[i:m]) + "|" + ",".join(str(t[0]) for t in y[j:n]))
            i, j = m, n
        want[(key, len(x), len(y), len(groups), ";".join(groups), len(links), sum(documents_of[p] == most[p[0]] for p in links),
              sum(documents_of[p] for p in links))] += 1
    found = alignment.with_pair_counts(alignment.aligned(documents(rows).repartition(3), *tokenizers)).collect()
    assert collections.Counter(tuple(r) for r in found) == want


def test_alignment_of_an_empty_table(documents, tokenizers):
    assert alignment.with_pair_counts(alignment.aligned(documents([]), *tokenizers)).count() == 0
    assert infill.fill_in_middle(documents([])).count() == 0
