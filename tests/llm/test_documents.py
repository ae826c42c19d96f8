"""Corpus operators against brute force, exact round trips and held-out rows, with odd inputs.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fareflow.llm import embeddings, fingerprints, language, lines, minhash, mixing, pages, pieces, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, score string"


def sentence(rng, words=60, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = [(at, sentence(rng), "en", f"s{at % 3}", "kept") for at in range(30)]
    base = rows[4][1].split()
    for at in range(30, 50):  # one group of near copies, each with its own edit
        rows.append((at, " ".join([*base[: at], f"edit{at}", *base[at:]]), "en", "s0", "kept"))
    rows += [(50, rows[7][1], "en", None, None), (51, None, None, None, None), (52, "", "en", "s1", None), (53, "Hi", "en", "s1", None)]
    rows += [(54, "hi", "en", "s1", None), (None, rows[7][1], "en", "s1", None), (50, rows[7][1], "en", None, None), (55, "x" * 70_000, "en", "s2", None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[at : at + width]) for at in range(max(1, len(words) - width + 1))} if words else set()


def groups(sets, linked):
    low = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[b] < low[a] and linked(sets[a], sets[b]):
                    low[a], changed = low[b], True
    return low


def test_near_duplicates_equal_brute_force(documents):
    found = minhash.near_duplicates(documents, width=2).collect()
    sets = {row.doc_id: shingles(row.text, 2) for row in documents.collect() if row.doc_id is not None}
    expected = groups(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b))
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles) == (expected[row.doc_id], len(sets[row.doc_id]))
        assert row.kept == (row.doc_id == row.component_id)
    left = minhash.drop_near_duplicates(documents, width=2)
    assert left.columns == documents.columns
    assert sorted(row.doc_id for row in left.collect() if row.doc_id is not None) == sorted({x for x in expected if expected[x] == x})


def test_bands_of_many_groups_are_resolved(spark):
    rng = random.Random(8)
    base = [f"w{at}" for at in range(100)]
    rows = []
    for at in range(120):  # edits of many sizes around one text: links, and pairs just below the threshold
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(100)] = f"e{rng.randrange(10**6)}"
        rows.append((at, " ".join(words)))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    sets = {key: shingles(text, 2) for key, text in rows}
    expected = groups(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    assert {row.doc_id: row.component_id for row in found} == expected


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 16))
    points[100:160] = points[5] + rng.normal(size=(60, 16)) * 0.12
    rows = [(at, [float(x) for x in row]) for at, row in enumerate(points)]
    rows += [(300, rows[5][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, [1.0, 2.0]), (None, rows[5][1])]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    sound = {key: np.array(row) / np.linalg.norm(row) for key, row in rows[:301]}
    expected = groups(sound, lambda a, b: a @ b >= 0.95)
    links = {a: sum(bool(sound[a] @ sound[b] >= 0.95) for b in sound if b != a) for a in sound}
    assert len(found) == len(rows)
    met = sum(row.n_links for row in found)
    assert 0.99 * sum(links.values()) <= met <= sum(links.values())
    assert {row.vec_id: row.component_id for row in found if row.vec_id in sound} == expected
    assert all(row.n_links == 0 and row.kept for row in found if row.vec_id not in sound)


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(5)
    rows = [[2.0], [3.0], [-1.0], [1.0, 0.1], [1.0, 0.1], [2.0, 0.3], [0.0, 1.0], [1.0, 2.0, 3.0]]
    rows += [(np.array([5.0, 1.0, 0.0, 2.0, 1.0]) + rng.normal(size=5) * 0.1).tolist() for _ in range(30)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    links = {row.vec_id: (row.n_links, row.component_id) for row in found.collect()}
    assert [links[at] for at in range(8)] == [(1, 0), (1, 0), (0, 2), (2, 3), (2, 3), (2, 3), (0, 6), (0, 7)]
    assert {links[at] for at in range(8, 38)} == {(29, 8)}


def test_fingerprints_follow_the_next_document(documents):
    found = fingerprints.compare_with_edits(documents, rows_per_range=7).collect()
    assert len(found) == documents.count()
    by_key = {row.doc_id: row for row in found}
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    from hashlib import sha256

    for own, following in ((3, 4), (29, 30), (49, 50), (54, 55)):
        text, more = texts[own], texts[following]
        cut = len(text) // 4
        assert by_key[own].edited_sha256 == sha256((text[: len(text) - cut] + more[:cut]).encode()).hexdigest()
        assert by_key[own].fingerprint == fingerprints.fingerprint(text)
    assert by_key[7].fingerprint == by_key[50].fingerprint
    assert by_key[3].near_edited > 0.4 > by_key[3].near_next


def test_repeated_passages_go_and_the_first_stays(spark):
    rng = random.Random(5)
    passage = [sentence(rng, 9) for _ in range(9)]
    long_line = sentence(rng, 55)
    rows = [(1, "\n".join(["one " + sentence(rng), *passage, "tail " + sentence(rng)])), (2, "\n".join([sentence(rng), *passage, sentence(rng)])),
            (3, "\n".join([sentence(rng, 8), long_line, sentence(rng, 8)])), (4, "short\n" + long_line + "\nAll rights reserved."), (5, "All rights reserved."),
            (6, None), (7, ""), (7, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_lines", F.lit("old"))
    found = {row.doc_id: row for row in lines.drop_repeated_passages(frame).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1]
    assert found[2].removed_lines == 9 and found[4].text == "short\nAll rights reserved."
    assert found[5].text == "All rights reserved." and found[6].text is None and found[7].text == ""


def test_passages_of_short_lines_go_whole(spark):
    rng = random.Random(8)
    rows, left = [], {}
    for at in range(0, 60, 2):
        size = rng.randrange(3, 14)
        words = sentence(rng, rng.randrange(51, 61)).split()
        passage = [" ".join(words[start : start + size]) for start in range(0, len(words), size)]
        around = [[f"own{own} {sentence(rng, 9 + 20 * (at % 4))} own{own}" for _ in range(2)] for own in range(2)]
        rows += [(at + own, "\n".join([around[own][0], *passage, around[own][1]])) for own in range(2)]
        left |= {at: rows[-2][1], at + 1: "\n".join(around[1])}
    found = lines.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text for row in found} == left


def test_passages_inside_lines_go(spark):
    rng = random.Random(9)
    passage, twice = sentence(rng, 51), sentence(rng, 45)
    rows = [(1, f"{sentence(rng)} {passage} {sentence(rng)}"), (2, f"  Some words,  {passage.replace(' ', '  ')} and  more.\n\nEnd"),
            (3, f"Start {passage}"), (4, f"{twice} between\n{twice}\n\nlast"), (5, " ".join(passage.split()[:39])), (6, f"\n\n{passage}\n\n")]
    found = {row.doc_id: row for row in lines.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[5].text == rows[4][1]
    assert found[2].text == "  Some words, and  more.\n\nEnd" and found[2].removed_lines == 0
    assert found[3].text == "Start" and found[4].text == f"{twice} between\n\nlast" and found[4].removed_lines == 1
    assert found[6].text == "" and found[6].removed_lines == 5


def test_pieces_equal_the_library_and_decode_to_the_text(spark, documents):
    model = pieces.load_model(pieces.default_model_path())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    rng = random.Random(2)
    texts = ["", " ", " " * 37 + "x", "a" * 300, "naïve 日本語 😀\n\t<s>", "x = [1, 2]\n    return x"]
    texts += ["".join(rng.choices("abcdeéth n\n.,_-(){}=019", k=150)) for _ in range(300)]
    assert model.encode(texts) == library.encode(texts)
    encoded = pieces.encode_texts(documents)
    assert encoded.where("NOT restored").isEmpty()
    assert pieces.decode_texts(encoded).where(F.col("decoded") != F.coalesce("text", F.lit(""))).isEmpty()


def test_mix_meets_its_targets(documents):
    rows = documents.dropna(subset=["doc_id"]).dropDuplicates()
    found = mixing.mix_sources(rows, block_words=8)
    taken = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(row.taken - row.target) <= 8 + 0.05 * row.target for row in taken)
    assert found.where("taken > 2 * size").isEmpty() and found.count() == rows.count()
    again = mixing.mix_sources(rows.repartition(5), block_words=8)
    assert found.exceptAll(again).isEmpty()
    mixed = mixing.mixed_documents(rows, block_words=8)
    assert mixed.columns == rows.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == found.agg(F.sum("taken")).first()[0]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "er", "ung"]}
    rows = [(" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for lang in ("aa", "bb") for _ in range(40)]
    model = language.fit_language_model(spark.createDataFrame([*rows[5:], (None, "aa"), ("kalo", None)], "text string, lang string"))
    test = spark.createDataFrame([*rows[:5], (None, None), ("123 !?", None)], "text string, lang string")
    assert [row.lang_pred for row in language.add_language(test, model).collect()] == ["aa"] * 5 + ["und", "und"]
    empty = language.fit_language_model(test.where("false"))
    assert {row.lang_pred for row in language.add_language(test, empty).collect()} == {"und"}


def test_samples_draw_copies_one_by_one(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same words in every document").alias("text"), F.lit("en").alias("lang"))
    assert language.fit_language_model(rows, max_documents=400).labels == ("en",)
    assert 300 < language.tx.bounded_sample(rows, language.tx.row_hash(rows), 400).count() < 500


def test_quality_separates_junk_from_prose(spark):
    rng = random.Random(6)
    prose = [sentence(rng).capitalize() + "." for _ in range(1200)]
    junk = [" ".join([f"W{rng.randrange(9)}!!"] * 60).upper() for _ in range(100)]
    frame = lambda texts: spark.createDataFrame([(text,) for text in texts], "text string")
    model = quality.fit_quality_model(frame(prose[:600]), frame(prose[600:] + junk))
    found = quality.add_quality(frame([*prose[:20], *junk[:20]]), model).collect()
    assert [row.predicted for row in found] == [1] * 20 + [0] * 20
    assert all(0 <= row.score <= 1 for row in quality.add_quality(frame(["", None]), model).collect())


def test_nearest_examples_are_exact_and_score_toxic_text(spark):
    rng = random.Random(7)
    rude = ["grumblefoo", "snarkwit", "boorish"]
    plain = lambda: " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(60))
    rows = [(at, plain() + (" " + rng.choice(rude) if at % 4 == 0 else ""), int(at % 4 == 0)) for at in range(240)]
    frame = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(frame.select("text"), frame)
    scores, ids, cosines = toxicity.score_toxicity(model, [plain() + " SNARKWIT!", plain(), ""])
    assert scores[0] > 0.5 > max(scores[1:]) and len(ids[0]) == len(cosines[0])
    index, terms = model.index, np.arange(min(6, len(model.terms.keys)))
    weights = np.ones(len(terms)) / np.sqrt(len(terms))
    _, near = index.nearest(terms, weights)
    found, all_scores = index._scores(terms, weights, np.arange(index.blocks))
    assert np.allclose(near, np.sort(all_scores)[::-1][: len(near)])


def test_main_text_leaves_out_page_furniture(spark):
    article = "<article><h1>Title &amp; more</h1><p>First  part<br>goes on<p>Second</p><div class='comments'><p>Nice!</p></div></article>"
    page = "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav>Menu</nav><div class=x1>Same  words</div>{}<footer>End</footer>"
    assert pages.main_text(page.format(article)) == "Title & more\nFirst part goes on\nSecond"
    rows = [(at, "https://Site.example/a", page.format(f"<div id=m{at}><p>Story number {at} is here</p><p>Common line</p></div>")) for at in range(8)]
    rows += [(8, None, None), (9, "x", "plain text"), (10, "//b.example", "<p>")]
    found = {row.page_id: row.text for row in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story number 3 is here\nCommon line"
    assert (found[8], found[9], found[10]) == ("", "plain text", "")


@pytest.mark.parametrize("inner", [
    "<script>var x = 1;</script>", "<style>p { color: red }</style>", "<button>Click</button>", "<noscript>Turn it on</noscript>",
    "<select><option>One<option>Two</select>", "<span class='ad'>Buy now</span>", "<span class=ad><div>Buy</div> now</span>",
    "<textarea>Write</textarea>", "<svg><text>Logo</text></svg>", "<div class='related-posts'><a href=x>Other story</a></div>",
])
def test_main_text_leaves_out_what_stands_in_the_article(inner):
    between = f"<body><article><p>First part</p>{inner}<p>Second part</p></article></body>"
    assert pages.main_text(between) == "First part\nSecond part"
    within = pages.main_text(f"<body><article><div>First {inner} part</div></article></body>")
    assert within.split() == ["First", "part"]


def test_article_sections_may_have_names_of_asides():
    page = "<article><p>Text</p><div class='related-work'><p>Others tried <a href=x>this</a> before</p></div><div id=search-methods>Find it</div></article>"
    assert pages.main_text(page) == "Text\nOthers tried this before\nFind it"


def test_lists_that_few_articles_share_stay(spark):
    shared, menu = "<ul><li>Flour</li><li>Sugar</li></ul>", "<div><p>Home and news</p></div>"
    page = "<html><body>{}<div id=m><p>Story number {} is here and goes on for a while</p>{}</div></body></html>"
    rows = [(at, "https://big.example/a", page.format(menu, at, shared if at < 8 else "")) for at in range(400)]
    found = {row.page_id: row.text for row in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story number 3 is here and goes on for a while\nFlour\nSugar"
    assert found[300] == "Story number 300 is here and goes on for a while"


def test_pages_get_only_the_templates_they_have(spark):
    page = "<div><p>Menu {}</p></div><p>Story {}</p>"
    rows = [("big.example", at, page.format(at % 8, at)) for at in range(80)]
    found = pages.page_templates(spark.createDataFrame(rows, "host string, page long, html string")).collect()
    assert len(found) == 80 and all(len(row.template) == 1 for row in found)


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert minhash.near_duplicates(none).isEmpty() and fingerprints.compare_with_edits(none).isEmpty()
    assert lines.drop_repeated_passages(none).isEmpty() and mixing.mix_sources(none).isEmpty() and mixing.mixed_documents(none).isEmpty()
    assert pieces.encode_texts(none).isEmpty()
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
    assert pages.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    labelled = none.select(F.col("doc_id").alias("id"), "text", F.lit(1).alias("toxic"))
    scored = toxicity.add_toxicity(documents, toxicity.fit_toxicity_model(none, labelled))
    assert scored.where("predicted = 0").count() == documents.count()
    model = quality.fit_quality_model(none, none)
    assert quality.add_quality(documents, model).count() == documents.count()


def test_words_without_a_letter_are_told_by_the_whole_word():
    at = quality.MEASURES.index("words without a letter")
    assert quality.measure('("""a") 1234 ... 007b')[at] == 0.5 and quality.measure("")[at] == 0
