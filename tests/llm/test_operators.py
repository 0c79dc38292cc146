"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import extraction, jaccard, mixing, neighbours, pieces, quality, repeats, rules, shards, toxicity
from strata.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"
ODD = [(None, None), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "x" * 30_000), (None, "one two three")]


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=40))
    rows = []
    for i in range(120):
        own = rng.choices(words, k=rng.choice([3, 6, 9, 14, 30, 120]))
        if i % 5 == 0 and rows:
            own = (rng.choice(rows)[1] or "").split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                own[rng.randrange(len(own))] = rng.choice(words)
        text = " ".join(own)
        rows.append((i, f"{text}\n{shared}" if i % 7 == 0 else text))
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Column names clash with those that operators add."""
    rows = [(i, t, ["en", "fr", None][k % 3], ["a", "b", "c", None][k % 4], "x", "y") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_remove_repeats(docs, texts):
    got = {(r.doc_id, r.text): r for r in repeats.remove_repeats(docs, min_words=10).collect()}
    seen = {}
    unique = sorted({t for t in texts if t[0] is not None}, key=lambda t: t[0])
    for doc_id, text in unique:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 9):
            if seen.setdefault(tuple(words[i : i + 10]), (doc_id, i)) != (doc_id, i):
                gone[i : i + 10] = [True] * 10
        row = got[doc_id, text]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.kept_text == " ".join(w for w, g in zip(words, gone) if not g)
        assert sum(s.end - s.start for s in row.repeats) == sum(gone)


@pytest.mark.parametrize("length,percent", [(4, 85), (2, 80), (1, 60)])
def test_near_duplicates(docs, texts, length, percent):
    sets = {}
    for doc_id, text in texts:
        words = WORD.findall((text or "").lower())
        grams = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = grams
    root = {d: d for d in sets if d is not None}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(root)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    rows = [r for r in jaccard.near_duplicates(docs.where("doc_id is not null"), length, percent).collect()]
    assert len(rows) == sum(t[0] is not None for t in texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(d, len(sets[d]), find(d)) for d in ids}
    assert jaccard.near_duplicates(docs, length, percent).count() == len(texts)


def test_long_chains_are_not_compared_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 4)
    heads = spark.range(1, 40).selectExpr("id as doc", "id - 1 as head")  # each document may link to the one before
    unique = spark.range(40).selectExpr("id as _doc", "id as _h1", "0 as _h2", "10 as bytes")
    clusters = {r["_doc"]: r["clusters"] for r in jaccard.comparisons(heads, heads.selectExpr("doc as node", "0L as root"), unique).collect()}
    assert max(sum(c["parts"] for c in its) for its in clusters.values()) == 2
    assert all({c["cluster"] for c in clusters[i]} & {c["cluster"] for c in clusters[i - 1]} for i in range(1, 40))


def test_near_duplicates_in_small_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard.near_duplicates(docs, 1, 60).collect()}
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 2)
    assert {tuple(r) for r in jaccard.near_duplicates(docs, 1, 60).collect()} == whole


def test_stages_tell_rows_apart_by_id_and_text(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(80)) for name in "abcd")
    schema = "doc_id long, text string, n_chars long"
    rows = [(1, a, 0), (2, a + " more", 0), (2, b, 0), (3, c, 0), (None, c + " more", 0), (None, d, 0), (None, d, 0)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, schema), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (2, b), (3, c), (None, d)])
    rows = [(1, a, 0), (2, f"{a} {b}", 0), (2, c, 0), (None, f"{a} {d}", 0), (None, "few words", 0)]
    cut = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, schema), "").collect()
    assert Counter((r.doc_id, r.text) for r in cut) == Counter([(1, a), (2, b), (2, c), (None, d), (None, "few words")])


def test_components(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 200), (300, 100), (7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {200: 100, 300: 100}


def test_pieces_are_weighed_by_how_often_the_model_makes_them(spark, docs, texts):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.weigh(docs, pieces.Vocabulary.load(model_file))
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    own = Counter(i for _, text in texts for i in model.encode(text or "") or [model.piece_to_id("▁")])
    counts = np.array([own[int(i)] for i in vocabulary.ids]) + pieces.SMOOTHING
    assert np.allclose(vocabulary.scores, np.log(counts / counts.sum()))
    nothing = pieces.weigh(docs.where("false"), vocabulary)
    assert len(set(nothing.scores)) == 1
    assert pieces.encode(docs.where("false"), nothing).count() == 0


def test_pieces_are_found_by_their_hash():
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    none = np.array([0, 2**64 - 1], np.uint64)
    keys = np.concatenate((none, vocabulary.hashes[::-1], vocabulary.hashes + np.uint64(1)))
    hit, place = vocabulary.find(keys)
    assert (hit == np.isin(keys, vocabulary.hashes)).all() and hit.sum() >= len(vocabulary.hashes) and vocabulary.crowd > 1
    assert (vocabulary.hashes[place] == keys[hit]).all()


def test_pieces_are_the_best_and_decode(spark, docs, texts):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = {vocabulary.texts[int(i)]: s for i, s in zip(vocabulary.ids, vocabulary.scores)}
    unknown = vocabulary.scores.min() - pieces.UNKNOWN_COST
    samples = ["the cat", "", "a  b", "été\n", "日 ▁x", "hello"]
    for text, (ids, score, others) in zip(samples, pieces.encode_texts(pa.array(samples), vocabulary, 4)):
        data, ways = b" " + text.encode(), []

        def walk(at, total):
            if at == len(data):
                ways.append(total)
                return
            size = len(data[at:].decode()[0].encode())
            if data[at : at + size] not in plain:
                walk(at + size, total + unknown)
            for end in range(at + 1, len(data) + 1):
                if data[at:end] in plain:
                    walk(end, total + plain[data[at:end]])

        walk(0, 0.0)
        assert vocabulary.decode(ids.tolist()) == text
        assert np.allclose([score, *(s for s, _ in others)], sorted(ways, reverse=True)[:4])
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).select("text", "decoded").collect()
    assert len(rows) == len(texts) and all(r.decoded == (r.text or "") for r in rows)


def test_encoding_takes_little_memory():
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(200_000)]  # made up, so that few occur twice
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]})
    tracemalloc.start()
    try:
        encoded = sum(len(b) for b in pieces._encoded_rows(vocabulary, 2, ["text"])(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoded == len(batch) and peak < 130_000_000


def test_quality_rule_counts(docs, texts):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.apply_rules(docs).collect())
    want = Counter()
    for doc_id, text in texts:
        words, lines, covered = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], set()
        times = Counter(zip(words, words[1:], words[2:]))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            covered |= {i, i + 1, i + 2} if times[window] > 1 else set()
        want[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want


def test_rare_and_unnamed_languages_are_held_against_their_own_text(spark):
    rng = random.Random(8)

    def text(common, size):  # made-up words between common ones
        return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=5)) for _ in range(size))

    english, german = ["the", "of", "and", "to"], ["der", "die", "und", "das"]
    rows = [(i, text(english, 6000), "en") for i in range(150)] + [(1000 + i, text(german, 200), "de") for i in range(4)]
    rows += [(2000, text(german, 200), None), (2001, text(english, 200), None), (2002, text(english, 200).upper(), None)]
    kept = {r.doc_id: r.kept for r in rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(kept) == len(rows)
    assert {i for i, k in kept.items() if not k} == {2002}


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).select("source", "size", "source_size", "target", "taken", "positions").collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r["size"] and len(r.positions) * r["size"] == r.taken for r in rows)
    targets = {r.source: r.target for r in rows}
    longest = max(r["size"] for r in rows)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= longest
        assert target <= 2 * sum(r["size"] for r in rows if r.source == source) + 1e-6
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    order = [r.position for r in mixing.in_training_order(mixing.mix_sources(docs)).select("position").collect()]
    assert order == sorted(order) and all(0 <= p <= 1 for p in order)


def test_mix_gives_each_use_its_place_in_training(docs, texts):
    rows = mixing.with_places(mixing.mix_sources(docs).select("doc_id", "positions")).collect()
    uses = sorted((place, at) for r in rows for place, at in zip(r.places, r.positions, strict=True))
    assert len(rows) == len(texts) and [place for place, _ in uses] == list(range(len(uses)))
    assert [at for _, at in uses] == sorted(at for _, at in uses)


def test_shards_are_gapless_and_even(spark, docs, texts):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy " * 20).otherwise(F.repeat(F.lit("ab"), (F.col("id") % 90).cast("int"))).alias("text"))
    for rows, shards_ in ((shards.assign_shards(many, 4).toPandas(), 4), (shards.assign_shards(docs, 4).toPandas(), 4)):
        for _, own in rows.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
    assert len(rows) == len(texts)
    size = shards.assign_shards(many, 4).groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    assert size["rows"].sum() == 4000
    size = size["bytes"]
    assert len(size) == 4 and size.max() < 1.05 * size.mean()


def test_shards_part_a_text_that_a_third_of_all_documents_repeat(spark):
    hot = F.col("id") % 3 == 0
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(hot, F.lit("copy " * 20)).otherwise(F.rpad(F.col("id").cast("string"), 100, "-")).alias("text"))
    got = shards.assign_shards(rows, 16).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == 30_000 and len(size) == 16 and size.max() < 1.05 * size.mean()
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    points = [(i, rng.normal(size=8).tolist()) for i in range(1500)] + [(i, [1.0] * 8) for i in range(1500, 1600)]
    points += [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] + [1.0] * 7), (5003, [None] + [1.0] * 7)]
    table = spark.createDataFrame(points, "vec_id long, embedding array<double>")
    got = neighbours.nearest(neighbours.build_index(table, shard_rows=600), table.where("vec_id % 50 = 0"), k=5).toPandas()
    good = np.array([p for _, p in points[:1600]])
    hits = 0
    for query in range(0, 1600, 50):
        far = np.sqrt(((good - good[query]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(1600), far)) if i != query][:5]
        own = got[got["query_id"] == query].sort_values("rank")
        assert len(own) == 5 and np.allclose(own["score"], far[own["vec_id"]])
        hits += len(set(want) & set(own["vec_id"]))
    assert hits >= 0.9 * 5 * 32 and not set(got["query_id"]) & {5000}


def test_main_text(spark):
    page = '<html><head><title>T</title></head><body><nav><a href="/">Menu</a></nav><div class="ad">Buy</div><article><h1>Title &amp; more</h1><p>One  <b>two</b><br>three.<p>Last &eacute;</article><div class="comments"><p>Nice!</p></div><footer>(c)</footer></body></html>'
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", ""), (4, "http://a.example/z", "plain words"), (1, "http://a.example/x", page)]
    got = sorted((r.page_id, r.text) for r in extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    text = "Title & more\n\nOne two three.\n\nLast é"
    assert got[:4] == [(1, text), (1, text), (2, ""), (3, "")]


LONG = " ".join(["Running text of an article that goes on for a while."] * 12)


@pytest.mark.parametrize("body,want", [
    (f"<article><h1>Head</h1><p>A lead.</p><div class=body><p>{LONG}</p></div></article>", ["Head", "A lead.", LONG]),
    (f"<div class=post><h1>Head</h1><div class=body><p>{LONG}</p></div></div><div class=date>Today</div>", ["Head", LONG]),
])
def test_main_text_keeps_what_stands_beside_the_longest_part(spark, body, want):
    rows = [(1, "http://a.example/x", body)]
    assert extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).first().text == "\n\n".join(want)


@pytest.mark.parametrize("body,want", [
    (f"<h2>Head</h2><div class=body><p>{LONG}</p></div><p>The end.</p>", ["Head", LONG, "The end."]),
    (f"<div class=body><p>{LONG}</p></div><p>&copy; 2024 A paper</p><h2>More</h2><div>Today</div>", [LONG]),
    (f"<div class=body><p>{LONG}</p></div><p><a href=/>All news</a></p><p>Shown after links.</p>", [LONG]),
    (f"<h1>Head</h1><p title=it's>{LONG}</p><p>It's over.</p>", ["Head", LONG, "It's over."]),
    (f"<p data-id='related' data-class=ad>{LONG}</p><p ID=ad-1>Buy</p>", [LONG]),
])
def test_article_keeps_short_prose_beside_the_container(body, want):
    blocks = extraction.read_blocks(f"<body>{body}</body>")
    assert [b.text for b in extraction.article(blocks, extraction.best_container(blocks)[0])] == want


@pytest.mark.parametrize("part", ["<p ", "<div>", "<!", "<!--", "</ul>", "<div class=ad>", "<script ", "<p a='", "<a =", "<textarea></textarea "])
def test_broken_markup_is_read_in_linear_time(part):
    start = time.process_time()
    extraction.best_container(extraction.read_blocks(part * (500_000 // len(part))))
    assert time.process_time() - start < 5


def test_main_text_of_a_page_unlike_its_host(spark):
    usual = f"<div class=story><p>{LONG}</p></div>"
    other = f"<div class=story><p>Short.</p></div><div class=report><p>{LONG}</p></div>"
    rows = [(i, "http://a.example/x", other if i == 9 else usual) for i in range(10)]
    got = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == LONG and LONG in got[9]


@pytest.mark.parametrize("body,want", [
    (f"<div class='content has-sidebar'><p>{LONG}</p><div class=sidebar>Links</div></div>", [LONG]),
    (f"<div id=page class=with-header><div class=site-header>Site</div><p>{LONG}</p></div>", [LONG]),
    (f"<div class='layout sidebar'><p>{LONG}</p></div>", [LONG]),
    (f"<form><label>Search</label><input><button>Go</button><p>{LONG}</p></form>", [LONG]),
    (f"<article><div class=article-header><h1>Head</h1></div><p>{LONG}</p></article>", ["Head", LONG]),
    (f"<article><h1>Head</h1><p>Short.</p></article><div class=comments><p>{LONG}</p></div>", ["Head", "Short."]),
    (f"<article></article><div class=ad>{LONG}</div>", []),
])
def test_marked_elements_hide_other_matter_only(body, want):
    assert [text for _, text, *_ in extraction.read_blocks(body)] == want


def test_models_on_held_out_rows(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("an", "or", "it", "ul", "es")]
    rows = []
    for i in range(900):
        text, bad = rng.choices(words, k=60), i % 3 == 0
        if bad:  # made-up insults, and shouting, stand for toxic and poor text
            text[5], text[30] = rng.choice(["zork", "blarg"]), rng.choice(["zork", "blarg"])
            text[40:] = [w.upper() + "!!" for w in text[40:]]
        rows.append((i, " ".join(text), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    train, test = table.where("doc_id % 4 <> 0"), table.where("doc_id % 4 = 0").unionByName(spark.createDataFrame([(None, None, 0), (-1, "", 0)], "doc_id long, text string, label int"))
    for module, name in ((toxicity, "toxicity"), (quality, "quality")):
        model = module.fit(train, table)
        scored = module.score(test, model).toPandas()
        assert scored[name].between(0, 1).all() and len(scored) == 227
        real = scored[scored["text"].fillna("") != ""]
        assert ((real[name] >= 0.5) == (real["label"] == 1)).mean() > 0.97


def test_search_equals_brute_force():
    rng = np.random.default_rng(4)
    rows = np.repeat(np.arange(500), 6)
    columns = np.concatenate([np.sort(rng.choice(80, 6, replace=False)) for _ in range(500)])
    weights = rng.random(3000)
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    index = toxicity.Examples.build(np.arange(80, dtype=np.uint64), np.ones(80), np.arange(500), np.zeros(500, int), rows, columns, weights)
    full = np.zeros((500, 80))
    full[rows, columns] = weights
    for i in range(0, 500, 25):
        cosine = full @ full[i]
        near, score = index.nearest(columns[6 * i : 6 * i + 6], weights[6 * i : 6 * i + 6], 10)
        assert np.allclose(score, np.sort(cosine)[::-1][:10])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labelled = spark.createDataFrame([], "doc_id long, text string, label int")
    for result in (repeats.remove_repeats(none), jaccard.near_duplicates(none), rules.apply_rules(none), mixing.mix_sources(none), shards.assign_shards(none),
                   neighbours.nearest(neighbours.build_index(vectors), vectors), extraction.main_text(pages),
                   toxicity.score(none, toxicity.fit(labelled, none)), quality.score(none, quality.fit(labelled, none))):
        assert result.count() == 0


@pytest.mark.parametrize("percent", [60, 80, 85])
@pytest.mark.parametrize("size", [8, 25, 60, 300, 1100])
def test_linked_sets_share_the_postings_that_their_kind_demands(size, percent):
    random = np.random.default_rng(size)
    for _ in range(20):
        whole = random.integers(0, 2**63, size, dtype=np.uint64)
        both = -(-percent * size // 100)
        cut = int(random.integers(both, size + 1))  # elements of the union go to one set, the other or both
        keys = [jaccard.postings(s, percent) for s in (whole[:cut], np.concatenate((whole[:both], whole[cut:])))]
        common = np.intersect1d(keys[0][0], keys[1][0])
        enough = []
        for key, kind in keys:
            shared = np.isin(key, common)
            enough.append({int(k) % jaccard.KINDS for k in np.unique(kind[shared]) if (kind[shared] == k).sum() >= k // jaccard.KINDS})
        assert enough[0] & enough[1]
