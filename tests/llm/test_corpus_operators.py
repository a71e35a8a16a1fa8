"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out accuracy."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import decontamination, language, line_quality, neighbours, packing, page_text, shards, similar_texts, toxicity, url_filter
from bazaar.llm.queries import word_tokenizer
from bazaar.llm.words import word_hash, words

DOCUMENT = "doc_id long, text string, lang string, score double, shard int, _text_key string"


def sentence(draw, n, sounds="ka lo mi tu re sa no vi pe du".split()):
    return " ".join("".join(draw.choices(sounds, k=draw.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    """Rows with columns that carry the names of results."""
    rows = [(i, t, None, 0.5, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


ODD = [None, "", "   ", "...", "É", "a" * 200_000, "one two\nthree", "one two\nthree"]


def test_words_hash_alike_wherever_they_stand():
    found = words(["Hello, WÖRLD hello", None, "a-b\tHELLO"])
    assert found.bounds.tolist() == [0, 3, 3, 6]
    assert {int(found.hashes[i]) for i in (0, 2, 5)} == {word_hash("hello")}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 256, 1000])
def test_permutation_covers_every_number(n):
    assert sorted(shards.permuted(np.arange(n), n, seed=3)) == list(range(n))


def test_shards_keep_rows_and_do_not_depend_on_partitions(spark):
    rows = documents(spark, ODD * 5)
    found = shards.shuffled_shards(rows, 3).select("doc_id", "shard", "slot").collect()
    again = shards.shuffled_shards(rows.repartition(7), 3).select("doc_id", "shard", "slot").collect()
    assert sorted(found) == sorted(again) and len(found) == 40
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (13, 14)
    assert shards.shuffled_shards(rows.limit(0), 3).count() == 0
    same = spark.range(100).select(F.lit(None).cast("long").alias("doc_id"))
    assert shards.shuffled_shards(same, 4).groupBy("shard").count().where("count = 25").count() == 4


def test_language_on_held_out_texts(spark):
    draw = random.Random(1)
    kinds = {"aa": "ka lo mi tu".split(), "bb": "sch ung ein ver".split()}
    rows = [(i, sentence(draw, 12, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 60)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = language.identify_languages(documents(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and [r.score for r in odd[:4]] == [0] * 4 and odd[4].lang_pred in kinds
    new = language.identify_languages(documents(spark, [sentence(draw, 9, kinds[k]) for k in ["aa", "bb"] * 20]), model).orderBy("doc_id")
    assert [r.lang_pred for r in new.collect()] == ["aa", "bb"] * 20
    nothing = language.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(documents(spark, ODD), nothing).collect()} == {"und"}


def test_pieces_join_to_the_tokenizer_s_ids(spark):
    texts = [*ODD[:5], "Don't stop!! 3,000 WÖRTER…", "x\x1cy Ünter. <|endoftext|>", sentence(random.Random(2), 3000)]
    rows = packing.pieces(documents(spark, texts), word_tokenizer(), 256, keep_ids=True).orderBy("doc_id", "piece").collect()
    tokenizer = packing.token_ids(word_tokenizer()).tokenizer
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.length for r in own[:-1]] == [256] * (len(own) - 1) and [r.start for r in own] == [256 * k for k in range(len(own))]


def test_packing_fills_sequences_and_meets_the_bound(spark):
    draw = random.Random(3)
    lengths = [draw.randint(1, 100) for _ in range(3000)]
    rows = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    found = packing.packed(rows, 100, group_rows=400).toPandas()
    assert sorted(found["doc_id"]) == list(range(3000))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 100
    assert found["sequence_id"].nunique() <= 1.01 * packing.fewest_bins(np.array(lengths), 100)
    assert packing.packed(rows.limit(0), 100).count() == 0


def test_lower_bound_never_exceeds_the_best_packing():
    def best(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        tries = [best(sizes[1:], (*rooms[:i], r - sizes[0], *rooms[i + 1:])) for i, r in enumerate(rooms) if r >= sizes[0]]
        return min([*tries, best(sizes[1:], (*rooms, 10 - sizes[0]))])

    draw = random.Random(4)
    for _ in range(60):
        sizes = [draw.randint(1, 10) for _ in range(6)]
        assert packing.fewest_bins(np.array(sizes), 10) <= best(tuple(sizes)) <= packing.best_fit(np.array(sizes), 10)[0].max() + 1


def test_toxicity_learns_stems_and_reads_clauses(spark):
    """The insult "grumpf" is made up."""
    draw = random.Random(5)
    texts = [sentence(draw, 30) + (f". You grumpf{draw.choice(['en', 'ig', 'ox'])} {sentence(draw, 3)}." if i % 3 == 0 else ".") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    score = lambda t: model.score([t])["score"][0]
    assert score("He is a grumpfling") > 0.5 > 0.3 > score(sentence(draw, 30))
    rules = toxicity.grammar()
    state, _ = rules["", toxicity.NEGATION]
    assert rules[state, toxicity.INSULT][1] == "denied insult"
    state, _ = rules[rules["", toxicity.TARGET][0], toxicity.SPEAKS]
    assert rules[state, toxicity.INSULT][1] == "aimed quoted insult"
    odd = documents(spark, ODD).select(toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()
    assert all(0 <= r.s < 0.3 for r in odd)
    unlabelled = toxicity.fit_toxicity(documents(spark, texts), labels.limit(0))
    assert unlabelled.score(["you idiot"])["score"][0] > unlabelled.score(["hello"])["score"][0]


def test_chain_marginals_equal_enumeration():
    draw = np.random.default_rng(6)
    evidence, transition = draw.normal(size=(7, 2)), draw.normal(size=(2, 2))
    bounds = np.array([0, 4, 4, 7])
    single, pairs = line_quality._chain(evidence, bounds, transition)
    expected, expected_pairs = np.zeros((7, 2)), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        paths = list(itertools.product((0, 1), repeat=b - a))
        weight = np.exp([sum(evidence[a + i, s] for i, s in enumerate(p)) + sum(transition[x, y] for x, y in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, s in enumerate(p):
                expected[a + i, s] += w
            for x, y in zip(p, p[1:]):
                expected_pairs[x, y] += w
    assert np.allclose(single, expected) and np.allclose(pairs, expected_pairs)


def test_line_quality_on_held_out_texts(spark):
    draw = random.Random(7)
    good = lambda: "\n".join(sentence(draw, 12).capitalize() + "." for _ in range(4))
    bad = lambda: "\n".join(" | ".join(sentence(draw, 1) for _ in range(9)) for _ in range(4))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = line_quality.fit_line_quality(documents(spark, [good() if i % 2 else bad() for i in range(200)]), labels)
    assert ((model.score([good() if i % 2 else bad() for i in range(50)])["score"] >= 0.5) == [bool(i % 2) for i in range(50)]).mean() > 0.95
    odd = documents(spark, ODD).select(line_quality.line_quality(F.col("text"), model)["score"].alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s <= 1 for r in odd)


def test_substituted_benchmark_passages_are_found(spark):
    draw = random.Random(8)
    items = [sentence(draw, 30) for _ in range(5)] + [sentence(draw, 7), None, ""]
    changed = items[0].split()
    changed[9], changed[20] = "other", "words"
    texts = [f"{sentence(draw, 40)} {x} {sentence(draw, 9)}" for x in (" ".join(changed), items[1].upper(), items[5], "", "")] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 5)}
    kept = decontamination.without_benchmark(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(3, len(texts))) and kept.columns == documents(spark, []).columns
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    model = url_filter.fit_urls(url_filter.labelled_urls(spark))
    urls = ["https://a.B.org/es/1?x", "http://b.org", "http://www.mega-casino.example/play", "http://www.county-library.example/en/4", None, "no url"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judged(rows, [("allow", "org/"), ("block", "b.org/es/")], model).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.b.org", "/es/1", "b.org/es/", "block")
    assert got[1].rule is None and [got[i].verdict for i in (2, 3, 4, 5)] == ["block", "allow", "allow", "allow"]


def test_overlaps_equal_set_operations():
    draw = np.random.default_rng(9)
    grams = [np.unique(np.concatenate([draw.integers(0, 90, 40), draw.integers(100, 9000, n % 50)])).astype(np.uint64) for n in range(700)]
    overlaps, others = similar_texts.Overlaps(grams), np.arange(1, 700, 3)
    for x in (0, 5, 699):
        expected = [len(set(grams[x]) & set(grams[y])) / len(set(grams[x]) | set(grams[y])) for y in others]
        assert np.allclose(overlaps.similarity(x, others), expected)
    assert len(overlaps.rare) and similar_texts.Overlaps([grams[0], grams[0] + np.uint64(9999)]).similarity(0, np.array([1])) == 0


def test_similar_groups_equal_brute_force(spark):
    draw = random.Random(9)
    texts = list(ODD[:5]) + ["one two", "two one", "one two"]
    for copies in [30, *(draw.randint(1, 6) for _ in range(25))]:
        base = sentence(draw, draw.randint(20, 120) + 5 * copies).split()
        for _ in range(copies):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    grams = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := re.findall(r"[^\W_]+", (t or "").lower())) else set() for t in texts]
    group, partners = list(range(len(texts))), [set() for _ in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = grams[i], grams[j]
        if texts[i] is not None and (texts[i] == texts[j] or a and len(a & b) >= 0.8 * len(a | b)):
            partners[i].add(texts[j])
            partners[j].add(texts[i])
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    rows = documents(spark, texts)
    links = [len(p - {t}) for p, t in zip(partners, texts)]
    assert max(links) > 3
    assert {r.doc_id: (r.group_id, r.links) for r in similar_texts.similar_groups(rows).collect()} == dict(enumerate(zip(group, links)))
    kept = similar_texts.first_of_groups(rows.unionByName(rows))
    assert sorted(r.doc_id for r in kept.where("text is not null").collect()) == sorted({g for g, t in zip(group, texts) if t is not None})
    # Blocks of a bucket count what a whole bucket counts.
    for size in ({"block_chars": 9000}, {"block_texts": 12}):
        linked = similar_texts.linked_texts(rows, **size)
        assert {r.text_key: r.n for r in linked.groupBy("text_key").agg(F.sum("links").alias("n")).collect()} == {
            hashlib.md5(t.encode()).hexdigest(): n for t, n in zip(texts, links) if n}
        joined = similar_texts.connected_components(linked.selectExpr("text_key as a", "explode(joined) as b"))
        assert joined.select("component").distinct().count() == len({g for g, n in zip(group, links) if n})
    assert similar_texts.similar_groups(rows.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(10)
    vectors = draw.normal(size=(400, 24)).astype(np.float32)
    vectors[5:20] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 24), (1000, [float("nan")] * 24), (1050, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0 or vec_id = 6"), recall=1.0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in (*range(0, 400, 50), 6):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(own) == 5
        hits += len(set(own) & set(np.lexsort((np.arange(400), -near))[:5].tolist()))
        if q == 6:
            assert own == [5, 7, 8, 9, 10]
    assert hits >= 0.95 * 45 and len(found) == 45
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_page_text_leaves_the_template_out(spark):
    """The pages are made up; every host has a template of its own."""
    def page(i):
        return (f"<html><head><title>t{i}</title></head><body><div id='top'>Our shop</div><nav><a>Home {i}</a></nav><div class=main>"
                f"<h1>Story {i} &amp; more</h1><p>First <b>line</b>\n {i}<p>Second &lt;{i}&gt;</div><div class='comments'><p>Nice {i}</p></div>"
                "<script>if (a<b) '</p>'</script><footer>Imprint</footer>")

    rows = [(i, "http://a.example/x", page(i)) for i in range(6)] + [
        (10, "http://b.example/", "<article><h1>Alone</h1><p>One&nbsp;page.</article><aside>More</aside>"),
        (11, None, "plain text"), (12, "http://a.example/", None), (13, "", ""), (14, "http://c.example/", "<div>" * 3000 + "deep" + "</div>" * 9)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i} & more\nFirst line {i}\nSecond <{i}>" for i in range(6))
    assert [got[i] for i in (10, 11, 12, 13, 14)] == ["Alone\nOne page.", "plain text", "", "", "deep"]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def page_texts(spark, pages):
    """Texts of made-up pages of one host."""
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_text(rows).orderBy("page_id").collect()]


def test_pages_without_an_article_element_keep_their_text(spark):
    top = "<div id=top>Our shop</div>"
    new = [f"{top}<article><h1>Story {i}</h1><p>Text {i}</p></article>" for i in range(9)]
    old = [f"{top}<div class=content><h1>Old {i}</h1><p>Words {i}</p></div>" for i in range(2)]
    assert page_texts(spark, new + old) == [f"Story {i}\nText {i}" for i in range(9)] + [f"Old {i}\nWords {i}" for i in range(2)]


def test_copies_of_an_article_do_not_make_its_parts_template(spark):
    story = lambda i, more="": f"<article><h1>Story {i}</h1><p>Text {i} of this shop</p>{more}<div class=sign>Our shop</div></article>"
    table = "<table><tr><td>Length</td><td>3 m</td></tr></table>"
    told = [f"Story {i}\nText {i} of this shop" for i in range(5)]
    assert page_texts(spark, [story(i) for i in range(5)] + [story(7, table)] * 4) == told + ["Story 7\nText 7 of this shop\nLength 3 m"] * 4


def test_icons_and_custom_elements_hide_no_text(spark):
    page = ("<article><p>One<svg class='a'/> two <svg-icon name=x></svg-icon><button-group>three</button-group></p>"
            "<p>Four<svg viewBox='0'><path d=''/><text>hidden</text></svg><button>hidden</button></p></article>")
    assert page_texts(spark, [page]) == ["One two three\nFour"]


def test_text_after_a_deep_nest_stays_in_its_article(spark):
    deep = "<div>" * 80 + "quoted" + "</div>" * 80
    assert page_texts(spark, [f"<div><article>{deep}<p>after</p></article></div><p>outside</p>",
                              f"<article><div>{deep}<article>inner</article></div><p>after</p></article><p>outside</p>",
                              "<article>" * 70 + "inner" + "</article>" * 69 + "<p>after</p></article><p>outside</p>"]) == [
        "quoted\nafter", "quoted\ninner\nafter", "inner\nafter"]


def test_names_that_mention_a_sidebar_do_not_hide_the_page(spark):
    story = lambda i: f"<h1>Story {i}</h1><p>Text {i} of this shop</p>"
    comments = "<div id='comments' class='comments-area'><p>" + "A long made-up comment. " * 3 + "</p></div>"
    side = "<div class='left-sidebar'><p>More</p></div>"
    pages = [f"<body class='one-sidebar page-node'><div>{story(0)}</div>{comments}</body>", f"<div class='content with-sidebar'>{story(1)}{side}</div>",
             f"<form id='form1'><div class='menu'>Home</div>{story(2)}</form>", f"<main class='has-comments'>{story(3)}</main>{comments}",
             f"<div class='sidebar-layout'><nav>A long menu of all the things here</nav><article class='social'>{story(4)}</article></div>"]
    assert page_texts(spark, pages) == [f"Story {i}\nText {i} of this shop" for i in range(5)]


def test_short_benchmark_items_are_found(spark):
    draw = random.Random(11)
    items = [sentence(draw, n, ["ba", "fo", "gi", "hu", "je"]) + f" z{n}" for n in range(8)]
    cut = lambda n, i: " ".join("changed" if k == i else w for k, w in enumerate(items[n].split()))
    texts = [f"{sentence(draw, 20)} {x} {sentence(draw, 20)}" for x in (*items, *(cut(n, i) for n in (4, 7) for i in range(n + 1)), cut(3, 0))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    changed = {(8 + i, 4) for i in range(5)} | {(13 + i, 7) for i in range(8)}
    alone = {(i, 0) for i, t in enumerate(texts) if "z0" in t.split()}
    assert {(i, i) for i in range(8)} | changed | alone <= found and (21, 3) not in found
    kept = decontamination.without_benchmark(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 21]


def test_queries_in_small_clusters_get_all_their_neighbours(spark):
    draw = np.random.default_rng(12)
    centres = np.eye(24)[np.concatenate([np.repeat(np.arange(10), 60), np.arange(10, 24)])]
    rows = [(i, v.tolist()) for i, v in enumerate(centres + draw.normal(size=centres.shape) * 0.01)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table, recall=0.5).groupBy("query_id").count().collect()
    assert len(found) == len(rows) and {r["count"] for r in found} == {5}
    few = neighbours.nearest(table.limit(4), table.limit(4)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [3] * 4


def test_page_text_keeps_what_an_article_names_itself(spark):
    """Headings' ids, names of an article's own subject, and headings that all articles share."""
    def page(i):
        return (f'<body><nav>Home</nav><article><h1>Dish {i}</h1><h2 id="search-trees">Trees {i}</h2><p class="social-history">Eaten since {i}.</p>'
                f'<section id="related-work"><h2>Related work</h2><p>See {i}.</p></section><h2>Ingredients</h2><ul><li>{i} eggs</ul><h2>Method</h2>'
                f'<p>Stir {i} times.</p><div class="share-buttons">Share</div><div id="comments"><p>Nice, says {i}.</p></div></article></body>')

    assert page_texts(spark, [page(i) for i in range(5)]) == [
        f"Dish {i}\nTrees {i}\nEaten since {i}.\nRelated work\nSee {i}.\nIngredients\n{i} eggs\nMethod\nStir {i} times." for i in range(5)]


def test_page_text_keeps_an_entry_header_without_an_article(spark):
    page = lambda i: (f'<body><header class="site-header"><h1>Shop</h1></header><div><header class="entry-header"><h1>Title {i}</h1></header>'
                      f"<p>Words {i} and more of them.</p></div></body>")
    assert page_texts(spark, [page(i) for i in range(5)]) == [f"Title {i}\nWords {i} and more of them." for i in range(5)]


def test_page_text_of_very_long_pages(spark):
    pages = ["<article>" + "".join(f"<h2>Part {i}</h2><p>Text {i}</p>" for i in range(n)) + "</article>" for n in (20_000, 20_001)]
    assert [t.count("\n") for t in page_texts(spark, pages)] == [39_999, 40_001]


def test_repeated_words_are_compared_once(spark):
    """A table full of zeros in a document and in a benchmark item."""
    items = spark.createDataFrame([(1, "0 " * 2_000), (2, "one two three four five six seven eight nine ten")], "item_id long, text string")
    texts = ["0 " * 100_000, "a changed word two three four five six seven eight nine ten", "0 0 0"]
    found = decontamination.contaminated(documents(spark, texts), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2)}


def test_columns_with_clashing_names_keep_their_values(spark):
    rows = documents(spark, ["one two three four five six seven", "words of another text altogether, and more of them"])
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    assert [r["_text_key"] for r in decontamination.without_benchmark(rows, items).collect()] == ["x"]
    assert [r["_text_key"] for r in similar_texts.first_of_groups(rows.withColumn("_row_key", F.lit(3))).collect()] == ["x", "x"]
    pages = spark.createDataFrame([(1, "http://a/", "<p>Text</p>", "mine")], "page_id long, url string, html string, _host string")
    assert [(r.text, r["_host"]) for r in page_text.extract_text(pages).collect()] == [("Text", "mine")]
