"""Each operator against brute force or exact round trips, on small made-up rows."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, exact_copies, packing, quality, sharding, simhash

from .conftest import ODD

TEXTS = ["a b c d e f g h i j k l", "A b c d e f g h i j k L", "x", "", None, "the cat sat on the mat and the cat sat on the mat again",
         "## $$ %% && ** << >> || # $ and so on", "same\nsame\nsame\nother\n\n \n", "tab\tand\x0bfeed\x0c and\x85next"]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).select("id", *(sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 2, 16, 17))).toPandas()
    assert (rows.s1 == 0).all()
    assert set(rows.s16[rows.s16 != rows.s17].index) == set(rows.s17[rows.s17 == 16].index)
    counts = collections.Counter(rows.s16)
    assert len(counts) == 16 and max(counts.values()) < 1.4 * 5000 / 16


def test_slots_are_gapless_even_for_one_hot_key(documents):
    docs = documents([(7, "same")] * 300 + [(None, "x")] * 50 + [(i, "t") for i in range(100)]).repartition(7)
    found = sharding.shard_rows(docs, "doc_id", 4).toPandas()
    assert len(found) == 450 and "shard" in found
    for _, group in found.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))


def _quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    cover = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(cover))


def test_quality_measures_equal_brute_force(documents):
    texts = TEXTS + [t for _, t in ODD]
    found = documents(list(enumerate(texts))).select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.measures.*", "q.*").collect()
    for r in found:
        want = _quality(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_quality_keeps_prose_and_drops_symbols(documents):
    prose = "It was the best of times, and it was the worst of them, as far as anybody in the town could tell at night."
    docs = documents([(1, prose), (2, " ".join(w + "###" for w in prose.split())), (3, "short"), (4, None)])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_stop_words_judge_only_languages_that_have_some(documents):
    turkish = ("Sabah erkenden kalkan yaşlı balıkçı kayığını denize indirdi ve kürek çekmeye başladı. Hava serindi, martılar limanın üstünde "
               "dönüyordu. Kıyıdaki evlerin ışıkları birer birer sönerken uzaktan vapurun düdüğü duyuldu. Adam ağlarını attı, sonra termosundan "
               "çay doldurup güneşin doğuşunu seyretti. Öğleye doğru kasalar balıkla dolmuştu; torunu iskelede sevinçle bekliyordu, birlikte "
               "pazara gidip akşam yemeği için taze ekmek aldılar.")
    russian = ("Рано утром старый рыбак спустил лодку и взялся за вёсла. Было прохладно, над гаванью кружили чайки. В домах на берегу гасли огни, "
               "издалека донёсся гудок парохода. Он забросил сети, налил чаю и долго смотрел, как встаёт солнце. К полудню ящики были полны рыбы; "
               "внук радостно ждал его у причала, потом они вместе пошли на рынок и купили к ужину свежего хлеба.")
    english = ("Early that morning the old man put his boat to sea and began to row. It was cool, and gulls were circling over the harbour. "
               "One by one the lights in the houses went out, and the horn of a steamer was heard from far away. He cast his nets, poured "
               "some tea and watched the sun as it rose over the bay.").upper()
    keywords = " ".join(f"cheap{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    docs = documents([(1, turkish), (2, russian), (3, russian), (4, english), (5, keywords)], {1: "tr", 2: "ru", 3: "en", 4: "en", 5: "en"})
    assert min(len(t.split()) for t in (turkish, russian, english)) >= 50
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [1, 2, 3, 4]


def test_exact_copies_equal_brute_force(documents):
    texts = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(100 + i, f"single {i}") for i in range(200)]
    fold = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()  # bytes.lower() changes A-Z only
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[fold(t)].append(i)
    for r in exact_copies.copy_groups(documents(texts)).collect():
        group = groups[r.text_sha256]
        assert r.doc_id in group and (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


def test_a_full_filter_only_costs_time(documents, monkeypatch):
    hashes = documents([(i, f"t{i % 700}") for i in range(1000)]).select(F.xxhash64("text").alias("h"))
    spark = hashes.sparkSession
    for bits in (64, 2**12, 2**20):
        again = exact_copies.may_repeat(spark, F.col("h"), exact_copies.repeated_filter(hashes, bits))
        flags = hashes.groupBy("h").agg(F.count("*").alias("n")).withColumn("again", again).collect()
        assert all(r.again for r in flags if r.n > 1)
        assert bits < 2**20 or sum(r.again for r in flags if r.n == 1) < 10


def test_the_filter_grows_with_the_rows(spark):
    assert exact_copies.filter_bits(0) == exact_copies.SEGMENT_BITS
    assert exact_copies.filter_bits(10**7) == 2**28 and exact_copies.filter_bits(10**12) == exact_copies.MOST_BITS
    hashes = spark.range(0, 300_000, 1, 3).select(F.xxhash64(F.when(F.col("id") < 299_000, F.col("id")).otherwise(F.col("id") % 50)).alias("h"))
    again = exact_copies.may_repeat(spark, F.col("h"), exact_copies.repeated_filter(hashes))
    found = hashes.groupBy("h").agg(F.count("*").alias("n")).groupBy(F.col("n") > 1, again).count().collect()
    counts = {(several, held): n for several, held, n in found}
    assert counts[True, True] == 50 and (True, False) not in counts
    assert counts.get((False, True), 0) < 300_000 / 50


def test_drop_copies_keeps_one_row_of_each_text(odd):
    kept = exact_copies.drop_copies(odd)
    assert kept.columns == odd.columns
    rows = kept.collect()
    texts = [(r.text or "").encode().lower() for r in rows]
    assert len(texts) == len(set(texts)) == len({(t or "").encode().lower() for _, t in ODD})
    assert {r.doc_id for r in rows if r.text and r.text.lower() == "one line"} == {5}


def test_drop_copies_leaves_columns_of_any_name_alone(odd):
    names = ["hash", "AGAIN", "digest", "of", "best", "hash_"]
    kept = exact_copies.drop_copies(odd.select("*", *(F.lit(n).alias(n) for n in names)))
    assert kept.columns == odd.columns + names
    assert {tuple(r) for r in kept.select(*names).collect()} == {tuple(names)}
    assert kept.count() == exact_copies.drop_copies(odd).count()


def _print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force(documents):
    texts = TEXTS + [t for _, t in ODD]
    for r in documents(list(enumerate(texts))).select("doc_id", simhash.fingerprint(F.col("text")).alias("p")).collect():
        assert r.p % 2**64 == _print(texts[r.doc_id])


def test_fold_counts_over_255_hashes():
    hashes = np.random.default_rng(1).integers(0, 2**64, 3001, np.uint64)
    want = sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.fold(hashes) == want


def _prints():
    """Fingerprints in chains of close ones, in a dense ball around one, and alone."""
    rng = np.random.default_rng(5)
    found = list(rng.integers(0, 2**64, 300, np.uint64))
    for _ in range(40):
        at = int(rng.integers(0, 2**64, dtype=np.uint64))
        for _ in range(12):
            found.append(np.uint64(at))
            for b in rng.choice(64, int(rng.integers(1, 6)), replace=False):
                at ^= 1 << int(b)
    found += [np.uint64(1 << i | 1 << j) for i in range(20) for j in range(i)]
    return np.unique(np.array(found, np.uint64))


def _classes(prints):
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ p) <= 3):
            a, b = sorted((find(i), find(i + 1 + int(j))))
            root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("part", [simhash.BUCKET_PART, 40])
def test_linked_fingerprints_equal_brute_force(spark, part):
    prints = _prints()
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    roots = {r.node: r.root for r in simhash.components(simhash.close_links(table, part)).collect()}
    got = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    want = _classes(prints)
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want)))


def test_near_copies_leave_one_document(documents, odd):
    long = " ".join(f"word{i}" for i in range(900))
    docs = documents([(3, long), (1, long + " end"), (2, "Start " + long), (9, "something else entirely, in a few words")])
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [1, 9]
    assert simhash.near_groups(odd).count() == len(ODD)
    assert simhash.drop_near_copies(odd).where("doc_id is null").count() == 2


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


GAPS = ["a  b   c \n d", "  lead", "trail  ", " \n \n ", "a\t \t b", "x   y", "it's we'll 'tis", "aaaaaaa aaa", "日本語 テスト 🎉🎉", "éa ́ İI", "a <|endoftext|> b<|endoftext|>"]


def test_byte_pairs_equal_the_tokenizers_library(documents, spark, tokenizers):
    file = f"{tokenizers}/byte_bpe_50k.json"
    texts = GAPS + TEXTS + [t for _, t in ODD]
    definition = bpe.share_definition(spark, file)
    docs = documents(list(enumerate(texts))).select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    library = Tokenizer.from_file(file)
    for r in docs.withColumn("back", bpe.decode(F.col("ids"), definition)).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.back == (texts[r.doc_id] or "")


def test_packed_pieces_add_up_to_the_documents(documents, spark, tokenizers):
    texts = GAPS + TEXTS + [t for _, t in ODD]
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    pieces = packing.pack_words(spark, documents(list(enumerate(texts))), tokenizers).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and len(p.ids) == 4 * p.length for p in own)


def test_word_ids_stay_right_when_no_more_words_are_kept(tokenizers, monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 5)
    file = f"{tokenizers}/word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(file), packing.WordIds(open(file, encoding="utf-8").read())
    for text in [t or "" for t in GAPS + TEXTS] + ["Stop. stop, STOP! No?", "A, b; c: 1. é. x.", "Stop. stop,"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) <= 5


def test_empty_tables_give_empty_results(documents, spark, tokenizers):
    none = documents([])
    assert sharding.shard_rows(none, "doc_id", 3).count() == 0
    assert exact_copies.copy_groups(none).count() == exact_copies.drop_copies(none).count() == 0
    assert simhash.near_groups(none).count() == simhash.drop_near_copies(none).count() == 0
    assert packing.pack_words(spark, none, tokenizers).count() == quality.keep_good(none).count() == 0
