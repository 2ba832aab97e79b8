"""The corpus operators on small tables that the tests make up, odd rows
included, against plain versions of the same rule."""

import gzip
import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakelens.llm import arc, languages, mainpage, neardup, packing, phrases, pieces, quality, tokens, vectors

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = "river stone light under the quiet bridge walks over seven old trees while rain falls softly and nobody speaks again".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Texts with gaps, repeats and a column named like an output."""
    base = prose(1, 300)
    texts = [base, base, base + " end", prose(2, 40), None, "", "  \n ", "a b", "A  b", "<|endoftext|> x", "naïve  日本   ▁ 😀", prose(3, 4000), base.replace(" ", "\n", 5)]
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")


def texts_of(documents) -> dict:
    return {r.doc_id: r.text for r in documents.collect()}


def test_token_counts_match_the_library(odd_documents):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(TOKENIZER), texts_of(odd_documents)
    for r in tokens.count_tokens(odd_documents, TOKENIZER).collect():
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.over_limit) == (len(text.encode()), r.n_tokens > 1024)


def test_pieces_of_random_texts_match_the_library():
    encoder, draw = tokens.BytePieces(TOKENIZER), random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "ß", " ", "　", "1", "'s", "<|endoftext|>", ".", "日本", "😀", "\x85", " the"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(4000)]
    expected = [e.ids for e in encoder.whole.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in encoder.ids(pa.array(texts))] == expected
    assert encoder.counts(pa.array(texts)).tolist() == [len(e) for e in expected]


def best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        rooms.remove(min(fitting)) if fitting else None
        rooms.append((min(fitting) if fitting else capacity) - n)
    return len(rooms)


def test_runs_place_pieces_as_best_fit_decreasing_does():
    draw = random.Random(3)
    for capacity in (7, 50, 64):
        lengths = [draw.randint(1, capacity) for _ in range(300)]
        runs = packing.plan_runs({n: lengths.count(n) for n in set(lengths)}, capacity)
        filled: dict[int, int] = {}
        for number, n in enumerate(sorted(lengths, reverse=True)):
            first, sequence, each, offset, length = runs[np.searchsorted(runs[:, 0], number, "right") - 1]
            place = sequence + (number - first) // each
            assert length == n and filled.get(place, 0) == offset + (number - first) % each * n
            filled[place] = filled.get(place, 0) + n
        assert max(filled.values()) <= capacity and len(filled) == best_fit(lengths, capacity)


def test_packing_keeps_every_token_once(spark, odd_documents):
    rows = packing.pack(odd_documents, TOKENIZER).toPandas().sort_values(["doc_id", "piece"])
    sizes = {r.doc_id: r.n_tokens + 1 for r in tokens.count_tokens(odd_documents, TOKENIZER).collect()}
    assert rows.groupby("doc_id")["length"].sum().to_dict() == sizes
    assert (rows["start"] == rows.groupby("doc_id")["length"].cumsum() - rows["length"]).all()
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed["offset"] == placed.groupby("sequence_id")["length"].cumsum() - placed["length"]).all()
    assert (placed["offset"] + placed["length"]).max() <= 1024
    assert packing.pack(odd_documents.limit(0), TOKENIZER).count() == 0


def test_near_duplicates_match_brute_force(spark, odd_documents):
    draw, texts = random.Random(8), texts_of(odd_documents)
    for group in range(4):  # copies with more and more changed words
        words = prose(100 + group, 200).split()
        for copy in range(12):
            changed = [w if draw.random() > copy / 250 else "new" + str(draw.random()) for w in words]
            texts[1000 + group * 50 + copy] = " ".join(changed)
    table = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    sets = {}
    for i, t in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in t or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = neardup.near_duplicates(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert {r.doc_id for r in neardup.drop_duplicates(table).collect()} == {i for i in sets if root[i] == i}
    assert neardup.near_duplicates(table.limit(0)).count() == 0


def test_near_duplicates_made_of_common_passages_are_found(spark):
    draw = random.Random(5)
    passages = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(40)) for _ in range(60)]
    texts = []
    for _ in range(150):  # two made-up texts each that differ in one passage
        chosen = draw.sample(range(60), 12)
        for other in (chosen[0], draw.choice([i for i in range(60) if i not in chosen])):
            texts.append(" ".join(passages[i] for i in [other, *chosen[1:]]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for _ in range(3):
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(table).collect()} == dict(enumerate(root))


def test_vector_search_is_exact_with_factor_one(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(700, 8)).round(1)
    values[300:500] = values[7]  # many equal vectors, so many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vectors.nearest(table, F.col("vec_id") % 20 == 0, factor=1.0, shard_rows=200, block_rows=10).toPandas()
    for query in range(0, 700, 20):
        score = (values * values[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(700), -score)) if i != query][:20]
        got = found[found["query_id"] == query].sort_values("rank")
        assert got["vec_id"].tolist() == order and np.allclose(got["score"], score[order])
    assert found["query_id"].max() < 700


def test_quality_is_learnt_from_pairs(spark):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(240)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    model = quality.fit(documents, labels, F.col("doc_id") < 120)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality.scored(model, F.col("text")).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows if i >= 120]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 242
    assert quality.fit(documents, labels.limit(0), F.lit(True)).score(np.zeros((1, quality.FEATURES)))[0] >= 0.5


def test_quality_is_learnt_from_every_labelled_document(spark):
    draw = random.Random(5)
    rows = []
    for i in range(13_000):
        good = draw.random() < 0.6
        rows.append((i, " ".join(draw.choices("ab cde FG h1 i, jk.".split(), [3, 3, 1 + (not good), 1, 1, 1], k=12)), int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit(table.select("doc_id", "text"), table.select("doc_id", "quality"), F.lit(True))
    x, good = quality.features(pa.array([t for _, t, _ in rows])), np.array([q == 1 for _, _, q in rows])
    assert np.allclose(model.mean, x.mean(axis=0), rtol=1e-9, atol=1e-12)
    z = (x - x.mean(axis=0)) / model.spread
    scores = z @ model.weights
    assert abs(model.threshold - np.quantile(scores, 1 - good.mean())) < 1e-6
    # At the best weights the pull of all pairs and the penalty cancel out.
    loses = np.zeros(len(rows))
    for i in np.flatnonzero(good):
        chance = 1 / (1 + np.exp(scores[i] - scores[~good]))
        loses[i] = chance.sum()
        loses[~good] -= chance
    slope = loses @ z / good.sum() / (~good).sum() - 1e-3 * model.weights
    assert np.abs(model.weights).max() > 0.1 and np.abs(slope).max() < 1e-4


def test_no_task_of_the_quality_fit_needs_two_python_workers(spark, monkeypatch):
    plans, store = [], quality.materialize

    def stored(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return store(rows)

    monkeypatch.setattr(quality, "materialize", stored)
    documents = spark.createDataFrame([(i, prose(i, 20)) for i in range(8)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id bigint, quality int")
    quality.fit(documents, F.broadcast(labels), F.lit(True))
    assert plans and all(plan.count("MapInArrow") == 1 for plan in plans)


def test_sequences_are_laid_out_without_python_workers(spark):
    documents = spark.createDataFrame([(1, "one"), (2, "two words")], "doc_id bigint, text string")
    plan = packing.pack(documents, TOKENIZER)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LocalTableScan") == 2


def test_languages_are_told_apart(spark):
    words = {"aa": "kalo mire tona sevi laku".split(), "bb": "schtum grenz pfahl zwerg kraus".split()}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[x], k=20)), x) for i in range(100) for x in [("aa", "bb")[i % 2]]]
    documents = spark.createDataFrame([*rows, (200, None, "aa"), (201, "123 !", None), (202, "", "bb")], "doc_id bigint, text string, lang string")
    filters = languages.fit(documents, F.col("doc_id") < 60)
    found = {r.doc_id: r.x for r in documents.select("doc_id", languages.identified(filters, F.col("text")).alias("x")).collect()}
    assert all(found[i].lang == x and found[i].score > 0.9 for i, _, x in rows)
    assert {found[i].lang for i in (200, 201, 202)} == {"und"}
    nothing = languages.fit(documents.limit(0), F.lit(True))
    assert documents.select(languages.identified(nothing, F.col("text")).alias("x")).where("x.lang <> 'und'").count() == 0


def test_fingerprints_compare_edits_and_neighbours(spark, odd_documents):
    texts = texts_of(odd_documents)
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in phrases.compare_neighbours(odd_documents).collect()}
    assert set(rows) == set(texts)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        own, next_ = texts[i] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 3] + next_[: len(own) // 3]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(own)
        assert rows[i].near_next == phrases.likeness(phrases.signature(own), phrases.signature(next_))
    assert rows[0].fingerprint == rows[3].fingerprint and rows[3].near_next > 0.9
    assert phrases.compare_neighbours(odd_documents.limit(0)).count() == 0


def test_merge_dropout_varies_and_decodes(spark, odd_documents):
    import sentencepiece

    library, texts = sentencepiece.SentencePieceProcessor(model_file=PIECES), texts_of(odd_documents)
    plain = pieces.encode(odd_documents, PIECES, dropout=0.0)
    assert all(r.pieces == library.encode(r.text or "") for r in plain.collect() if "▁" not in (r.text or ""))
    seen = set()
    for seed in (1, 1, 2):
        encoded = pieces.encode(odd_documents, PIECES, seed=seed, dropout=0.3)
        rows = pieces.decode(encoded, PIECES).collect()
        assert all(r.decoded == (texts[r.doc_id] or "") and r.score == "x" for r in rows)
        seen.add(tuple(tuple(r.pieces) for r in sorted(rows, key=lambda r: r.doc_id)))
    assert len(seen) == 2


def test_merge_dropout_draws_for_every_occurrence(spark, monkeypatch):
    documents = spark.createDataFrame([(i, " ".join(["transportation"] * 300)) for i in range(2)], "doc_id bigint, text string")
    rows = [r.pieces for r in pieces.encode(documents, PIECES, dropout=0.3).collect()]
    encoder = pieces.MergePieces(PIECES)
    cuts = [" ".join(str(i) if encoder.text[encoder.text_at[i]] != 32 else f"|{i}" for i in row).split("|")[1:] for row in rows]
    assert all(len(c) == 300 and len(set(c)) > 4 for c in cuts) and cuts[0] != cuts[1]
    texts, keys = pa.array([prose(1, 500), prose(2, 500)]), np.array([5, 6])
    together = encoder.encode(texts, keys, 1, 0.2)
    monkeypatch.setattr(pieces, "LONGEST", 0)  # every occurrence apart
    assert encoder.encode(texts, keys, 1, 0.2) == together


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies on this site to make it better for all of our readers.</div><script>var t="</p>";</script>
    <article><h1>A  title</h1><p>First &amp; best<br>line.<!-- <p>no</p> --><p>Be.</p><form><p>Your mail</p></form>
    <section id="comments"><p>I like this article very much, and so does everybody I know.</p></section></article>
    <aside>Other stories</aside><footer>&copy; 2020</footer></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>" + prose(1, 50)), (5, "<nav>a"), (6, "<article>cut <p off")], "page_id int, html string")
    found = {r.page_id: r.text for r in mainpage.extract(pages).collect()}
    assert found[1] == "A title\nFirst & best line.\nBe."
    assert (found[2], found[3], found[4], found[5]) == ("", "", prose(1, 50), "")


def test_main_text_survives_names_of_layouts_and_states():
    text = prose(1, 60)
    article = f"<h1>A title</h1><p>{text}</p>"
    around = "<nav><a href=/>Home</a></nav>{}<div class=sidebar><p>Other stories of the week</p></div>"
    for page in (
        f'<div class="content has-sidebar"><article>{article}</article></div>',
        f'<article class="post comments-open">{article}</article>',
        f'<div class="page--no-ads"><article>{article}</article></div>',
        f'<div class="social story"><article>{article}</article></div>',
    ):
        assert mainpage.main_text(around.format(page)) == f"A title\n{text}", page
    comments = f'<section class="comments"><p>{prose(2, 90)}</p><p>{prose(3, 90)}</p></section>'
    assert mainpage.main_text(f"<article>{article}{comments}</article>") == f"A title\n{text}"


def test_main_text_keeps_all_of_an_article():
    text = prose(1, 60)
    cases = {
        '<div class="share-price-table"><table><tr><td>ABC<td>4.5</table></div>': ["ABC", "4.5"],
        '<div class="notice-period"><p>Three months</p></div>': ["Three months"],
        "<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>": ["First source", "Second source"],
    }
    around = '<nav><a href=x>Home</a></nav><div class="ad-slot">Buy this now and save</div><article><h1>A title</h1><p>{}</p>{}</article><div class="comments-area"><p>{}</p></div>'
    for part, lines in cases.items():
        for comment in ("So true", prose(2, 3000)):
            assert mainpage.main_text(around.format(text, part, comment)).split("\n") == ["A title", text, *lines]
    assert mainpage.main_text('<div class="ad">Buy this now, only today</div><article><h1>Two words</h1></article>') == "Two words"


@pytest.mark.parametrize("part", ["<a", '<a "', "<div class=ad>", "<ul><li>", "</div><ul>", "<!", "<!--", """<b "'>""", "<p>x", "<script>", "&", "<"])
def test_malformed_pages_take_time_in_proportion(part):
    started = time.monotonic()
    mainpage.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 20



def arc_file(version: str, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up archive, with spaces in its URLs."""
    info = f"{version} 0 Test\n{' '.join(arc.FIELDS[version])}\n".encode()
    out = f"filedesc://x 0.0.0.0 20200101 text/plain {len(info)}\n".encode() + info + b"\n"
    for number, (url, block) in enumerate(records):
        more = "200 - - 0 x " if version == "2" else ""
        out += f"{url} 192.0.2.1 2020010100000{number} text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_survive_conversion(spark, tmp_path):
    head, long, binary = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n", b"same " * 300, bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    first = arc_file("1", [("http://a/ b", head + long), ("http://c", head + binary), ("http://d", head)])
    second = arc_file("2", [("http://e", b"no head"), ("http://f", head + long), ("http://f", head + b"short"), ("http://g", head + b"short")])
    table = spark.createDataFrame([("one", first), ("two", second), ("none", b""), ("null", None)], "archive string, content binary")
    path = os.path.join(tmp_path, "warc")
    arc.write_warc(table, path)
    rows = {(r.uri, r.date): r for r in arc.read_warc(spark, path).collect()}
    assert len(rows) == 7
    kept, revisit = rows["http://f", "2020-01-01T00:00:01Z"], rows["http://a/ b", "2020-01-01T00:00:00Z"]
    assert (kept.record_type, kept.stored_bytes) == ("response", 1500)
    assert (revisit.record_type, revisit.refers_to_id, revisit.payload_digest) == ("revisit", kept.record_id, hashlib.sha1(long).hexdigest())
    assert rows["http://c", "2020-01-01T00:00:01Z"].payload_digest == hashlib.sha1(binary).hexdigest()
    assert rows["http://e", "2020-01-01T00:00:00Z"].record_type == "resource"
    assert sum(r.record_type == "revisit" for r in rows.values()) == 1
    assert any(gzip.open(os.path.join(path, f)).read(9) == b"WARC/1.0\r" for f in os.listdir(path) if f.endswith(".gz"))


def test_texts_in_no_language_of_the_corpus_are_dropped(spark):
    from conftest import data_dir

    import corpus_pipeline

    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    draw = random.Random(1)  # made-up gibberish, and a made-up text in Finnish
    strange = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=900)) for _ in range(20)]
    strange.append("Pitkän matkan päässä vuorten takana asuivat sokeat tekstit kaukana maista, joissa puhutaan hiljaisuudessa. " * 3)
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(strange)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents.unionByName(added), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.where("doc_id >= 0").count() >= 0.999 * documents.where(F.col("text").rlike(r"\p{L}")).count()


def test_pipeline_without_languages_and_with_short_texts(spark):
    from conftest import data_dir

    import corpus_pipeline

    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text", "lang")
    unknown = documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unknown, "").count() == documents.count()
    # The first words of real texts stay, down to a few; made-up gibberish of any length above goes.
    words = [r.text.split() for r in documents.where("lang is not null and length(text) > 300").orderBy("doc_id").limit(60).collect()]
    draw = random.Random(2)
    short = [(-1 - i, " ".join(w[5 : 5 + n]), None) for i, (w, n) in enumerate(zip(words, [2, 3, 5, 9, 14, 25] * 10, strict=False))]
    strange = [(-1001 - i, "".join(draw.choices("bcdfghjklmnpqrstvwxyz  ", k=n)), None) for i, n in enumerate([60, 90, 200, 500] * 10)]
    added = spark.createDataFrame(short + strange, documents.schema)
    kept = corpus_pipeline.keep_known_languages(spark, documents.unionByName(added), "")
    assert kept.where("doc_id between -1000 and -1").count() >= 0.95 * len(short)
    assert kept.where("doc_id < -1000").count() <= 0.05 * len(strange)


def test_one_of_repeated_rows_stays(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(5, a, 1), (5, a, 1), (5, a, 1), (7, a + " end", 2), (3, b, 3), (None, c, 4), (9, c, 5), (None, None, 6), (8, None, 7), (8, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id int").repartition(4)
    kept = neardup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((rows[i] for i in (0, 4, 5, 6, 7, 8)), key=str)


def test_pipeline_stages_keep_the_columns(spark):
    from conftest import data_dir

    import corpus_pipeline

    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"pieces": F.lit(1), "id": F.col("lang"), "value": F.lit("x")})
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == documents.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_main_text_of_pages_with_and_without_helpful_markup():
    """All kinds of furniture, as elements and as named boxes, around articles of any length."""
    rest = "<div><a href=x>Home</a></div><div><a href=y>All our topics</a></div>"
    kinds = ["nav", "footer", "aside", "form", "div class=sidebar", "section id='site-footer'", "div class='cookie-notice'", "div role=banner", "ul class='related-posts'"]
    for words in (3, 12, 25, 70, 400):
        article = "".join(f"<p>{prose(i, words)}</p>" for i in range(4))
        expected = "\n".join(prose(i, words) for i in range(4))
        for i, kind in enumerate(kinds):
            # A box with nearly all of a page's text is its article, whatever its name.
            for size in (2, 9, 17, 30, 80 if words > 3 else 20):
                furniture = f"<{kind}><p>{prose(50 + i, size)}</p></{kind.split()[0]}>"
                for page in (f"{furniture}<article>{article}</article>", f"{rest}<main>{article}</main>{furniture}"):
                    assert mainpage.main_text(page) == expected, (words, kind, size)
        if words >= 25:
            assert mainpage.main_text(f"{rest}<div>{article}</div>{rest}") == expected
