"""Operators that learn from labels, page texts, token totals and the pipeline, on made-up rows and by held-out accuracy."""

import os
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlake.llm import html_text, language, token_counts, toxicity
from ledgerlake.llm.toxicity import Automaton, Scorer, Term


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = [Term(t, False, (1.0, 1.0, 1.0)) for t in ("nasty", "nastier", "abominable", "foul")] + [Term("grubb", True, (1.0, 0.0, 0.0))]
    match = Automaton(terms).match
    beginning = lambda word, text: min(_distance(word[:n], text) for n in range(len(word) + 1))
    words = ["grxbby", "gubbiest", "ffoul", "nasty", "nsty", "nastyy", "nqsty", "nqqty", "abominable", "abonimable", "abomnble", "abmnble", "foul", "fool", "grubb", "grubby", "grub", "xgrubb", "", "nastie"]
    for word in words:
        near = [(d, i) for i, t in enumerate(terms)
                if (d := (beginning if t.begins else _distance)(word, t.text)) <= toxicity.most_errors(t.text)]
        want = min(near)[0] if near else None
        found = match(word)
        assert (found and found[1]) == want, word


def test_misspelled_short_terms_and_beginnings_are_found_and_clean_neighbours_are_not(documents):
    # Made-up labelled texts: "scum" and "moron" are insults, "oron" is a clean word, and many words begin with "grubbel".
    docs = [(i, f"w{i} oron w{i + 1} calm") for i in range(300)]
    docs += [(1000 + i, f"v{i} scum v{i} moron v{i} grubbel{'abcdefgh'[i % 8]}") for i in range(100)]
    terms = toxicity.learn_terms(documents(docs).withColumn("toxic", (F.col("doc_id") >= 1000).cast("int")))
    assert len({(t.text, t.begins) for t in terms}) == len(terms)
    score = Scorer(terms).score
    for word in ("scum", "scumm", "sxum", "moron", "morron", "mpron", "grubbela", "grxbbela", "gubbelc"):
        assert score(f"what a {word} you are") >= 0.5, word
    assert score("the oron is here") == 0


def test_quoted_terms_count_less():
    score = Scorer([Term("nasty", False, (0.9, 0.7, 0.7))]).score
    assert score("you are a nasty person") > 0.5 > score('they read out the "nasty" letter') > 0
    assert score("you are a nastty person") > 0.5
    assert score(None) == score("") == score("a kind person") == 0


def test_toxicity_on_held_out_documents(spark, sf001):
    rows = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_on_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_rare_and_much_copied_languages_are_learnt(documents):
    rows = [(i, f"the cat and dog number {i}", "en") for i in range(3000)] + [(i, f"kissa ja koira {i}", "fi") for i in range(3000, 3003)]
    rows += [(i, f"der hund und die katze {i % 3}", "de") for i in range(4000, 24000)] + [(30000, "a slip", "xx")]
    learnt = language.learn_dictionaries(documents([r[:2] for r in rows], {i: k for i, _, k in rows}))
    assert list(learnt) == ["de", "en", "fi"]
    assert all(f"katze {i}".encode() in learnt["de"] for i in range(3))


def test_a_shared_header_does_not_fill_the_dictionary(documents):
    header = "all rights to this text are held by its first owner and nobody else " * 3
    docs = [(i, header + " ".join(f"word{i}x{k}" for k in range(200))) for i in range(200)]
    learnt = language.learn_dictionaries(documents(docs, dict.fromkeys(range(200), "en")))["en"]
    assert learnt.count(b"rights") < 40 and len(set(learnt.split())) > 1000


def test_language_of_odd_texts(documents):
    dictionaries = {"en": b"the cat and the dog " * 20, "de": b"der hund und die katze " * 20}
    docs = documents([(1, None), (2, "12 !?"), (3, "the dog and the cat and the dog"), (4, "die katze und der hund und die katze")])
    told = {r.doc_id: r.t for r in docs.select("doc_id", language.identify(F.col("text"), dictionaries).alias("t")).collect()}
    assert [told[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "en", "de"]
    assert language.learn_dictionaries(documents([(1, "text"), (2, None)])) == {}
    assert language.keep_known(documents([(1, "text")])).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p><b>First   words<br>of it.<p>Second &eacute; one.</p><div class="ad">Buy now</div><form><p>Your mail</p></form>
<section id="comments"><p>A reader says that this is good.</p></section><p>Last</p></article><aside><p>More to read</p></aside><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>only</nav>"), (5, "<p>open <a href='x")], "id int, html string")
    texts = {r.id: r.text for r in pages.select("id", html_text.extract(F.col("html")).alias("text")).collect()}
    assert texts[1] == "A & B\n\nFirst words of it.\n\nSecond é one.\n\nLast"
    assert texts[2] == texts[3] == texts[4] == ""


ARTICLE = ("<h1>A title</h1><p>" + "The first words of a long story about the sea and those who live by it. " * 3 + "</p><p>"
           + "Then some more of it follows here, as told by the keeper of the light. " * 3 + "</p>")


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar"><article>{ARTICLE}</article><div class="sidebar"><p>More to read</p></div></div>',
    f'<div class="page no-comments">{ARTICLE}</div>',
    f'<div class="layout sidebar-right"><nav><a href="/">Home</a></nav><main>{ARTICLE}</main><div class="comments"><article><p>I like it</p></article></div></div>',
    f'<form id="all"><div class="header">Site</div><article>{ARTICLE}</article></form>',
    f'<article>{ARTICLE}</article><div class="related"><article><p>Another story that is told elsewhere</p></article></div>',
])
def test_layout_around_the_article_is_no_side_matter(page):
    want = html_text.main_text(f"<article>{ARTICLE}</article>", html_text.train())
    assert want.count("\n\n") == 2 and html_text.main_text(page, html_text.train()) == want


@pytest.fixture
def totals(spark):
    from ledgerlake.sources.tables import new_run_folder

    return token_counts.TokenTotals(spark, new_run_folder(spark, "test-totals"))


def test_token_totals_follow_changes_and_ignore_replays(spark, totals):
    rows = lambda *x: spark.createDataFrame(list(x), "source string, lang string, tokenizer string, n_tokens long")
    a, b, c, new = ("s", "en", "v1", 5), ("s", "en", "v1", 7), (None, "de", "v1", None), ("s", "en", "v2", 6)
    assert totals.totals() is None
    totals.commit(0, token_counts.inserts(rows(a, b, c)))
    totals.commit(1, token_counts.revisions(rows(a), rows(new)))
    totals.commit(1, token_counts.revisions(rows(a), rows(new)))
    totals.commit(2, token_counts.deletes(rows(b)))
    assert {tuple(r) for r in totals.totals().collect()} == {("s", "en", "v2", 1, 6), (None, "de", "v1", 1, 0)}


def test_folded_batches_count_once(spark):
    from ledgerlake.sources.tables import new_run_folder

    root = new_run_folder(spark, "test-folded-totals")
    want = {}
    for batch in (0, 1, 5, 2, 3, 5, 0, 4, 9):
        totals = token_counts.TokenTotals(spark, root, fold_after=3)
        totals.commit(batch, token_counts.inserts(spark.createDataFrame([(f"s{batch % 2}", None, "v1", batch)], "source string, lang string, tokenizer string, n_tokens long")))
        want[batch] = batch
        assert len(totals._unfolded()[1]) < 3
        assert {(r.source, r.docs, r.tokens) for r in totals.totals().collect()} == {
            (f"s{k}", sum(b % 2 == k for b in want), sum(b for b in want if b % 2 == k)) for k in {b % 2 for b in want}}


def test_document_totals_equal_direct_counts(spark, sf001):
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    encoding = token_counts._encoding(open(file).read())
    assert isinstance(encoding, tiktoken.Encoding)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    found = token_counts.document_token_totals(spark, sf001).agg(F.sum("docs"), F.sum("tokens")).first()
    assert tuple(found) == (len(docs), sum(len(encoding.encode_ordinary(d.text or "")) for d in docs))


def test_pipeline_packs_what_the_stages_keep(spark, sf001):
    import corpus_pipeline

    docs = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    found = corpus_pipeline.run(spark, sf001).groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("tokens")).collect()
    assert {r.doc_id for r in found} < docs and len(found) > 0.7 * len(docs)
    assert all(r.n == r.tokens for r in found)


def test_two_labels_of_one_language_cost_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    half = docs.withColumn("lang", F.when((F.col("lang") == "en") & (F.col("doc_id") % 2 == 0), "eng").otherwise(F.col("lang")))
    same = language.languages_of(language.learn_dictionaries(half))
    assert same["en"] == same["eng"] and len(set(same.values())) == docs.select("lang").dropna().distinct().count()
    kept = language.keep_known(docs.withColumn("told", F.lit("own")))
    assert kept.columns == [*docs.columns, "told"]
    assert 0 < kept.where("told = 'own'").count() <= language.keep_known(half).count()


LONG = "The first words of a long story about the sea and those who live by it. " * 3
MENU = '<nav><a href="/">Home</a> <a href="/n">News</a></nav>'


@pytest.mark.parametrize("page, want", [
    (f"{MENU}<h1>A small story</h1><p>It rained all day in the town.</p><p>Nobody went out until the evening came.</p><footer>About us</footer>",
     ["A small story", "It rained all day in the town.", "Nobody went out until the evening came."]),
    (f"<p>{LONG}</p><p>Yes.</p><p>No.</p><p>{LONG}</p>", [LONG, "Yes.", "No.", LONG]),
    (f'<form id="form1">{MENU}<p>{LONG}</p><p>{LONG}</p></form>', [LONG, LONG]),
    (f'{MENU}<div class="legal-news"><p>{LONG}</p><p>{LONG}</p></div>', [LONG, LONG]),
    (f'<article><p>{LONG}</p><svg class="i"/><p>{LONG}</p><svg-icon></svg-icon><p>Last</p></article>', [LONG, LONG, "Last"]),
    (f"<title-bar></title-bar><article><p>{LONG}</p></article>", [LONG]),
    (f'<article><p>See <a href="x"">it</a> and <img alt=Don\'t> more</p><p>{LONG}</p></article>', ["See it and more", LONG]),
    (f'<nav><a href="/">Home</a><article><p>{LONG}</p></article>', [LONG]),
    (f'<div><nav><a href="/">Home</a></div><p>{LONG}</p><p>{LONG}</p>', [LONG, LONG]),
    (f'<p>{LONG}</p><div class="comments-list"><p>{LONG * 20}</p></div>', [LONG]),
    ("<form><p>Your name</p><p>Your mail</p></form>", [""]),
], ids=["short", "short lines", "form", "topic in a class", "closed svg", "title-bar", "stray quotes", "open nav", "open nav, no article", "comments", "only a form"])
def test_main_text_of_unusual_pages(page, want):
    assert html_text.main_text(page, html_text.train()) == "\n\n".join(t.strip() for t in want)


@pytest.mark.parametrize("tags", ["<div>" * 20_000 + "</b>" * 20_000, "<b>" + "<div>" * 20_000 + "</b>" * 20_000, "<nav>x" * 20_000, '<a href="x' * 20_000])
def test_many_nested_tags_take_little_time(tags):
    begin = time.process_time()
    html_text.main_text(tags, html_text.train())
    assert time.process_time() - begin < 3
