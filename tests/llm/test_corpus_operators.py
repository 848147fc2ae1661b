"""The corpus operators on small made-up rows, against brute-force versions
where there is one. Texts, ids and labels are invented for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import decontamination, language_id, mixing, near_duplicates, quality, repeats, sharding, toxicity, url_filter
from rentlens.llm.components import connected_components
from rentlens.llm.staging import in_sample

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, near copies, a very long text, blanks, nulls, repeated rows."""
    rng = random.Random(4)
    rows = []
    for family in range(6):
        base = words(family, 60 + 20 * family)
        for copy in range(8):
            text = list(base)
            for _ in range(copy % 5):
                text[rng.randrange(len(text))] = f"edit{rng.randrange(50)}"
            rows.append((family * 10 + copy, " ".join(text), "en", "a"))
    rows += [(100, None, None, None), (101, "", "en", "b"), (102, " \n\t ", "en", "b"), (103, "Two words", "en", "b"),
             (104, "two  WORDS", "en", "b"), (105, "one", "en", None), (106, " ".join(words(77, 60_000)), "en", "c"),
             (107, "é è Ü\x0b漢字", "en", "c"), (None, " ".join(words(0, 60)), "en", "c"), (0, rows[0][1], "en", "a")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).withColumn("size", F.lit(1)).withColumn("row", F.lit("x")).cache()


def shingles(text: str | None, width: int) -> set:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(docs, width, percent):
    sets = {i: shingles(t, width) for i, t, *_ in corpus() if i is not None}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if group[a] > group[b] and both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    found = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert len(found) == len(corpus())
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]]), r
            assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_members_are_linked_past_a_leader_that_neither_matches(spark):
    """Two edits apart from the leader each, the last two texts still match."""
    base = words(1, 100)
    other = base[:10] + ["x1", "x2", "x3"] + base[13:50] + ["y1", "y2", "y3"] + base[53:]
    rows = [(i, " ".join(base[:i] + [f"z{i}"] + base[i + 1 :])) for i in range(60, 70)] + [(1, " ".join(other)), (2, " ".join(other[:-1] + ["end"]))]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()}
    assert found[1] == found[2] == 1 and found[61] == 60


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, None)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1 and roots[0] != roots[100]


def test_text_statistics_equal_brute_force(docs):
    texts = [t or "" for _, t, *_ in corpus()] + ["a b c d e a b c d e", "x\nx\n\nx \n#$ <b>|", "!!\n!!"]
    spark = docs.sparkSession
    got = quality.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        text = texts[r["id"]]
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(5)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in quality.COUNTS[:5]) == want


def test_boosted_trees_are_monotonic_and_learn():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.5) ^ (rng.random(3000) < 0.1)).astype(float)
    model = quality.fit_trees(x, y, [-1, 0, 1])
    assert ((model.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.95
    for feature, sign in ((0, -1), (2, 1)):
        line = np.full((50, 3), 0.4)
        line[:, feature] = np.linspace(0, 1, 50)
        assert (np.diff(model.score(line)) * sign >= 0).all()


def test_languages_are_learned_and_odd_texts_are_undetermined(spark):
    speech = {"xx": "the cat and the dog were there then", "yy": "el gato y el perro no son los de la casa"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(speech[k].split(), k=30)), k) for i, k in enumerate(["xx", "yy"] * 30)]
    profiles = language_id.fit_profiles(spark.createDataFrame(rows, "id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "THE DOG, the cat!", 5), (2, "la casa de los gatos", 5), (3, "12 ½ ...", 5), (4, None, 5), (5, "", 5)], "doc_id long, text string, score int")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd, profiles).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values())
    assert language_id.identify_languages(odd, {}).where("lang_pred = 'und'").count() == 5


def test_repeated_lines_stay_once(spark):
    block = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, f"own words\n{block}\nend"), (2, f"{block}\nother words"), (3, "first line\nsecond line\nalone"), (4, None), (5, ""), (None, block), (2, f"{block}\nother words")]
    found = {(r["doc_id"], r["text"]): r["n_removed"] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), repeats.line_runs).collect()}
    assert found == {(1, rows[0][1]): 0, (2, "other words"): 4, (3, rows[2][1]): 0, (4, None): 0, (5, ""): 0, (None, block): 0}


@pytest.mark.parametrize("frequent", [3, repeats.FREQUENT])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, frequent):
    """Whether common runs are looked up in place or joined, the same lines go."""
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    rng = random.Random(8)
    common = "a\nb\nc"
    texts = {i: "\n".join(rng.choice([common, "d", "e e", " ", "f", "d"]) for _ in range(rng.randint(0, 9))) for i in range(60)}
    texts |= {60: "same\n" * 5, 61: "\n".join(words(3, 30_000)), 62: "\n".join(words(3, 30_000)[100:20_000])}
    seen, expected = {}, {}
    for i, text in texts.items():
        lines = [x for x in text.split("\n") if x.strip()]
        gone = set()
        for k in range(len(lines) - 2):
            if seen.setdefault(tuple(lines[k : k + 3]), (i, k)) != (i, k):
                gone |= {k, k + 1, k + 2}
        expected[i] = (len(lines), len(gone), [x for k, x in enumerate(lines) if k not in gone])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_units"], r["n_removed"], [x for x in r["text"].split("\n") if x.strip()])
             for r in repeats.remove_repeats(docs, repeats.line_runs).collect()}
    assert found == expected and expected[60][1] == 4 and expected[62][2] == []
    for cut in (repeats.line_runs, repeats.sentence_runs):
        assert repeats.remove_repeats(docs.where("false"), cut).count() == 0


def test_repeated_passages_go_from_the_middle_of_texts(spark):
    passage = " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words(3, 70)))
    unbroken = " ".join(words(5, 90))
    rows = [(i, " ".join(words(50 + i, 20)) + f" {p} " + " ".join(words(90 + i, 20)) + ".") for i, p in enumerate([passage, passage, unbroken, unbroken, ""])]
    found = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), repeats.sentence_runs).collect()}
    assert [found[i]["n_removed"] > 0 for i in range(5)] == [False, True, False, True, False]
    assert all(found[i]["text"] == rows[i][1] for i in (0, 2, 4))
    assert len(found[1]["text"].split()) < 65 and " ".join(words(51, 20)) in found[1]["text"]


def test_repeated_passages_go_to_their_last_sentence(spark):
    passage = f"{' '.join(words(3, 12))}. {' '.join(words(4, 12))}. Quite so. It is."
    short = "Well done. See you."
    rows = [(1, passage), (2, passage), (3, f"{' '.join(words(5, 15))}. {passage} {' '.join(words(6, 15))}."), (4, short), (5, short), (6, "Well done."), (7, "Well done.")]
    found = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), repeats.sentence_runs).collect()}
    assert found == dict(rows) | {2: "", 3: f"{' '.join(words(5, 15))}. {' '.join(words(6, 15))}.", 5: ""}


def test_repeated_passages_without_full_stops_go_but_for_their_edges(spark):
    passages = [" ".join(words(1000 + i, 51)) for i in range(300)] + [" ".join(["on", "and"] * 30)]
    rows = [(i + 1000 * copy, " ".join([*words(5000 + i + 1000 * copy, 20), p, *words(9000 + i + 1000 * copy, 20)])) for i, p in enumerate(passages) for copy in (0, 1)]
    found = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), repeats.sentence_runs).collect()}
    left = [len(found[i + 1000].split()) - 40 for i in range(len(passages))]
    assert max(left) < 2 * repeats.CUT_WITHIN + repeats.RUN_WORDS and np.mean(left) < 10


def test_mixing_meets_weights_and_keeps_rows_whole(spark):
    rows = [(i, f"text {i}", "en", "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.lit("old"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total=40_000)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "copy"]
    found = mixed.collect()
    sources = Counter(r["source"] for r in found)
    assert abs(sources["big"] - 10_000) < 400 and abs(sources[None] - 30_000) < 800
    counts = Counter(r["doc_id"] for r in found if r["source"] is None)
    spread = np.var([counts[i] for i in range(0, 20_000, 10)])
    assert 12 < spread < 18  # a Poisson distribution's variance is its mean, 15
    assert len({(r["doc_id"], r["copy"]) for r in found}) == len(found) and all(r["text"] == f"text {r['doc_id']}" for r in found)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


@pytest.mark.parametrize("shards", [1, 5])
def test_shards_are_even_and_keep_copies_together(docs, shards):
    placed = sharding.sharded(docs.withColumn("shard", F.lit("old")), shards).collect()
    slots = [(r["shard"], r["slot"]) for r in placed]
    sizes = Counter(s for s, _ in slots)
    assert len(placed) == len(corpus()) == len(set(slots)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slot < sizes[s] for s, slot in slots)
    assert Counter((r["doc_id"], r["text"]) for r in placed) == Counter((i, t) for i, t, *_ in corpus())


def test_a_group_larger_than_a_shard_is_split_evenly(spark):
    docs = spark.createDataFrame([(i, "same" if i < 500 else f"pair {i // 2}") for i in range(1000)], "doc_id long, text string")
    plan = sharding.shard_plan(docs, 8).collect()
    assert set(Counter(r["shard"] for r in plan).values()) == {125}
    assert sharding.shard_plan(docs.limit(0), 8).count() == 0


@pytest.mark.parametrize("copies", [2, 10])
def test_copies_stay_together_where_all_texts_have_them(spark, copies):
    docs = spark.range(16_000).selectExpr("id as doc_id", f"concat('text ', id div {copies}) as text")
    plan = sharding.shard_plan(docs, 16).collect()
    assert set(Counter(r["shard"] for r in plan).values()) == {1000} and len({(r["shard"], r["slot"]) for r in plan}) == 16_000
    homes = {(r["doc_id"] // copies, r["shard"]) for r in plan}
    split = [text for text, n in Counter(text for text, _ in homes).items() if n > 1]
    assert len(split) <= 16


def test_near_copies_share_a_shard(spark):
    """Made-up families of five texts that differ in a word or two."""
    rows = []
    for family in range(200):
        for copy in range(5):
            text = words(family, 80)
            text[copy * 9 : copy * 9 + 1 + copy % 2] = [f"edit{copy}"]
            rows.append((family * 5 + copy, " ".join(text)))
    plan = sharding.shard_plan(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert set(Counter(r["shard"] for r in plan).values()) == {125}
    homes = Counter(family for family, _ in {(r["doc_id"] // 5, r["shard"]) for r in plan})
    assert sum(n > 1 for n in homes.values()) <= 16


def test_groups_follow_their_links_to_a_common_shard(spark):
    """Linked groups that start apart: only propagation brings them together."""
    ties = spark.range(4000).selectExpr("id as hub", "id div 4 as bucket")
    groups = spark.range(4000).selectExpr("id as hub", "1L as n", "id div 4 as family", "cast(pmod(hash(id), 8) as int) as shard")
    after = sharding._propagated(groups, ties, 8).collect()
    split = lambda rows: sum(n > 1 for n in Counter(f for f, _ in {(r["family"], r["shard"]) for r in rows}).values())
    assert len(after) == 4000 and split(groups.collect()) > 900 and split(after) < 100
    assert max(Counter(r["shard"] for r in after).values()) < 650


def test_leaks_are_found_copied_and_paraphrased(spark):
    items = [(i, " ".join(words(i, 40))) for i in range(20)]
    changed = items[3][1].split()
    changed[4:30:4] = words(999, 7)
    around = lambda seed, text: " ".join(words(seed, 300)) + f" {text} " + " ".join(words(seed + 1, 300))
    docs = [(1, around(200, items[1][1].upper())), (2, around(300, " ".join(changed))), (3, around(400, "")), (4, None), (5, ""), (6, items[5][1])]
    docs += [(i, " ".join(words(i, 50))) for i in range(1000, 1030)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = decontamination.benchmark_leaks(frame, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 3), (6, 5)}
    assert decontamination.benchmark_leaks(frame, benchmark.limit(0)).count() == 0


def test_latent_space_is_fitted_on_all_documents(spark):
    """Every text holds two of the items' words. Other pairs in half of the texts,
    with each word as frequent as before, must change how alike the items are."""
    known = sorted({w for seed in range(40) for w in words(seed, 40) if len(w) > 4})[:200]
    benchmark = spark.createDataFrame([(i, " ".join(known[i::20])) for i in range(20)], "item_id long, text string")
    half = {r["id"] for r in spark.range(4000).where(~in_sample("id", 0.5)).collect()}
    second = {i: known[(7 * i + i // 200) % 200] for i in range(4000)}
    turned = second | dict(zip(sorted(half), [second[i] for i in sorted(half, reverse=True)]))

    def alike(others: dict[int, str]) -> np.ndarray:
        docs = spark.createDataFrame([(i, f"{known[i % 200]} {w}") for i, w in others.items()], "id long, text string")
        vectors = decontamination.fit_items(docs, benchmark).vectors
        return vectors @ vectors.T

    assert np.abs(alike(second) - alike(turned)).max() > 0.01


def test_word_pairs_stand_for_passages():
    rng = np.random.default_rng(3)
    passage, place = np.repeat(np.arange(50), 4), rng.integers(0, 30, 200)
    items = decontamination.Items([], [], [], None, idf=rng.random(30) + 0.1)
    dense = np.zeros((30, 30))
    for at in range(50):
        here = place[passage == at]
        row = np.bincount(here, items.idf[here], 30)
        dense += np.outer(row, row) / (items.idf[here] ** 2).sum()
    basis = rng.random((30, 5))
    assert np.allclose(decontamination._times(*decontamination._pair_weights(items, passage, place), basis), dense @ basis)


def test_leaks_of_items_longer_than_a_passage_are_found(spark):
    items = [(i, " ".join(words(i, n))) for i, n in enumerate([150, 400, 150, 400, 40])]
    changed = items[3][1].split()
    changed[::5] = words(999, 80)
    docs = [(i, " ".join(words(200 + i, 300)) + f" {text} " + " ".join(words(300 + i, 300))) for i, text in enumerate([items[0][1], items[1][1], "", " ".join(changed)])]
    docs += [(4, items[1][1]), (5, " ".join(items[1][1].split()[:200]))] + [(i, " ".join(words(i, 50))) for i in range(1000, 1030)]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 0), (1, 1), (3, 3), (4, 1)]


def test_disguised_toxic_words_are_read(spark):
    rng = random.Random(2)
    common = words(8, 300)
    rows = [(i, " ".join(rng.choices(common, k=30) + ["stupid" if i % 2 else "idiot"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(1500)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("text"), labelled)
    odd = ["you stup1d " + common[0], "so s t u p i d", "iiidiooot", "plain " + common[1], "", None, "STUPID!"]
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model).collect()}
    assert [found[i] for i in range(7)] == [1, 1, 1, 0, 0, 0, 1]
    nothing = toxicity.fit_toxicity(labelled.select("text"), labelled.limit(0))
    assert toxicity.score_toxicity(labelled.withColumnRenamed("id", "doc_id"), nothing).where("predicted = 1").count() == 0


def test_toxic_words_in_spelt_out_texts_are_read(spark):
    """Texts and labels are made up for the test."""
    rng = random.Random(3)
    common = words(8, 300)
    rows = [(i, " ".join(rng.choices(common, k=30) + ["stupid" if i % 2 else "idiot"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(1500)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("text"), labelled)
    odd = [" ".join("".join(x)) for x in ([*common[:2], "stupid"], [*common[:20], "stupid", *common[20:40]], common[:40], [w for _ in range(20) for w in (*rng.sample(common, 300), "idiot")])]
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model).collect()}
    assert [found[i] for i in range(4)] == [1, 1, 0, 1]


def test_urls_meet_curated_rules_then_mined_ones(spark):
    urls = [(i, f"https://{'cheap-pills' if i % 4 == 0 else 'news'}.example.net/{'en' if i % 3 else 'de'}/{i}", i % 4 == 0) for i in range(400)]
    mined = url_filter.mine_rules(spark.createDataFrame(urls, "page_id long, url string, bad boolean"))
    odd = [(1, "HTTP://A.Example.ORG/es/x?q#f"), (2, "http://x.com/de/1"), (3, "http://notorg/x"), (4, None), (5, "no scheme/de/"),
           (6, "https://m.cheap-pills.example.net/en/9"), (7, "https://news.example.net/en/9"), (8, "http://example.org"), (9, "http://b.org/de/")]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(odd, "page_id long, url string"), mined).collect()}
    assert [found[i]["rule"] for i in range(1, 10)] == ["example.org/es/", "com/de/", None, None, None, None, None, None, "org/"]
    assert [i for i in found if found[i]["verdict"] == "block"] and {i for i in found if found[i]["verdict"] == "block"} == {1, 2, 6}
    assert (found[1]["host"], found[1]["path"], found[5]["host"]) == ("a.example.org", "/es/x", "")


def test_mined_url_rules_equal_brute_force(spark):
    rng = random.Random(2)
    urls = [(f"http://{rng.choice('ab')}.{rng.choice('cde')}/{rng.choice('fgh')}/{rng.choice('ij')}?k={rng.choice('lm')}", None) for _ in range(300)]
    urls = [(u, ("a.c" in u and "/f" in u) or ("/g/i" in u and rng.random() < 0.9) or rng.random() < 0.1) for u, _ in urls]
    urls += [(None, True), ("http://a.c/f", None), *urls[:20]]
    docs = spark.createDataFrame(urls, "url string, bad boolean")
    pages = [(frozenset(r["t"]), r["bad"]) for r in docs.dropna().select(url_filter.url_tokens(F.col("url")).alias("t"), "bad").collect()]
    sure = {}
    for combination in {frozenset(c) for t, _ in pages for n in range(1, len(t) + 1) for c in combinations(sorted(t), n)}:
        held = [bad for t, bad in pages if combination <= t]
        if sum(held) >= 8 and sum(held) / len(held) >= 0.7:
            sure[combination] = (sum(held) / len(held), len(held))
    expected = {c: v for c, v in sure.items() if not any(sure.get(c - {t}, (0,))[0] >= v[0] for t in c)}
    mined = url_filter.mine_rules(docs, 8, 0.7, 0.01).collect()
    assert {frozenset(r["tokens"]): (r["confidence"], r["pages"]) for r in mined} == expected and len(expected) > 1
    assert all(r["rarest"] in r["tokens"] for r in mined)
    nothing = url_filter.mine_rules(docs.where("false"))
    assert nothing.count() == 0 and url_filter.judge_urls(docs.where("false").withColumn("page_id", F.lit(1)), nothing).count() == 0


def test_broken_text_is_seen_in_the_shown_part_only(spark):
    rows = [("<p>win%%% big</p>", True), ("<script>a = '###'</script><p>fine</p>", False), ("<!-- *** --><a href='###'>fine", False), ("plain ***", True), ("<script>###", False), ("", False), (None, None)]
    found = spark.createDataFrame(rows, "html string, expected boolean").select(url_filter.broken_text(F.col("html")).alias("bad"), "expected").collect()
    assert [r["bad"] for r in found] == [r["expected"] for r in found]


def test_pipeline_stages_pass_documents_on(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words(900, 40)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "shard", "slot"] and out.where("text is null").count() == 0
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_repeated_documents_are_spread_over_their_shard(spark):
    """Documents repeated three times: twins are neighbours as often as by chance."""
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id) as text", "explode(array(1, 2, 3)) as n").drop("n")
    rows = sharding.sharded(docs, 4).orderBy("shard", "slot").collect()
    assert Counter(r["shard"] for r in rows) == dict.fromkeys(range(4), 1500)
    twins = sum(a["doc_id"] == b["doc_id"] for a, b in zip(rows, rows[1:]))
    assert twins < 30  # about 8 by chance, 4000 if copies follow each other


def test_long_disguised_words_are_read():
    characters = toxicity.CharacterModel({g: 50 for w in ("stupid",) for n in (1, 2, 3) for g in [f"  {w} "[i : i + n] for i in range(8)]})
    raw = np.frombuffer(("st" + "u" * 60 + "pid").encode(), np.uint8)
    found = toxicity.disguised(raw, np.array([0, len(raw)]))
    assert [toxicity.restore(word, characters) for _, word in found] == ["stupid"]
