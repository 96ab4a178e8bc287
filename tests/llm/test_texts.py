"""Operators on document texts against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from skyfold.llm import language, quality_rules
from skyfold.llm.components import connected_components
from skyfold.llm.licences import licence_statements
from skyfold.llm.mixing import mixed
from skyfold.llm.similar_texts import one_per_group, similar_groups

#: A schema whose further columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, source string, key long, component string, tokens string"


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(k, t, s, k % 2, "x", None) for k, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS).repartition(3)


def words(draw: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "one", "Two words", "ä ö ü ß", "a b c d", "x" * 50_000]


# ------------------------------------------------------------ licences


def test_licence_statements_match_a_word_search(spark):
    texts = [
        *ODD, "MIT License", "the mit-license, the MIT\nLICENSE!", "mit licenses", "license mit", "GNU Lesser General Public License v3",
        "apache license mit license " * 300, "general public general public license", "mit licenſe", "Permission is hereby granted, free of charge, to any person",
    ]
    got = {r["doc_id"]: r for r in licence_statements(documents(spark, texts)).collect()}
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        row = got[k]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(own), len(at), min(at, default=None), max(at, default=None)), text
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert got[len(texts) - 1]["labels"] == "mit"
    assert licence_statements(documents(spark, [])).count() == 0


# ------------------------------------------------------------ similar texts


def brute_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        own = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))})
    root = list(range(len(texts)))

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [(len(sets[k]), find(k)) for k in range(len(texts))]


def near_copies(draw: random.Random) -> list[str | None]:
    """Chains of edited texts, a passage that most texts share, repeats and odd rows."""
    shared = words(draw, 60)
    texts: list[str | None] = list(ODD)
    for _ in range(25):
        base = words(draw, draw.choice([6, 20, 80, 200])) + (shared if draw.random() < 0.7 else [])
        for _ in range(draw.choice([1, 2, 5])):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(draw.choice([0, 1, 2])):
                base[draw.randrange(len(base))] = f"new{draw.random()}"
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "frequent"), [(1, 32), (2, 3)])
def test_similar_groups_match_all_pairs(spark, seed, frequent):
    texts = near_copies(random.Random(seed))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts), frequent=frequent).collect()}
    assert found == dict(enumerate(brute_groups(texts)))


def test_frequent_texts_link_with_their_extensions(spark):
    """An added word makes 5 shingles of 4, which is a similarity of exactly 80%."""
    draw = random.Random(4)
    pairs = [(" ".join(own[:8]), " ".join(own)) for own in (words(draw, 9, 10**9) for _ in range(40))]
    texts = [text for pair in pairs for text in pair for _ in range(40)]
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(documents(spark, texts)).collect()}
    assert found == {k: k - k % 80 for k in range(len(texts))}


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(words(random.Random(3), 50))
    docs = documents(spark, [None, text, text.upper(), text + " end", "", "other"])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5]
    assert one_per_group(documents(spark, [])).count() == 0


def test_repeated_ids_are_grouped_by_row(spark):
    draw = random.Random(9)
    a, b, c = (" ".join(words(draw, 50)) for _ in range(3))
    rows = [(0, a), (1, b), (1, b), (2, c), (2, a + " end"), (3, None), (3, None), (4, c), (None, "other"), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(0, a), (2, c), (3, None), (None, "other"), (None, b)], key=str)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(200)] + [(500, 500), (301, 300), (300, 301)]
    found = {(r["node"], r["component"]) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(201)} | {(300, 300), (301, 300)}


# ------------------------------------------------------------ quality rules


def brute_counts(text: str | None) -> tuple[int, ...]:
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(own) - 4):
        places.setdefault(tuple(own[i : i + 5]), []).append(i)
    again = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_text_counts_match_brute_force(spark):
    draw = random.Random(5)
    texts = [*ODD, "a b c d e a b c d e", "l\nl\n\n \nl ", "# <b> & $5\r\n# <b> & $5", *(" ".join(words(draw, 60, 4)) for _ in range(5)), "\n".join(words(draw, 90, 30))]
    rows = documents(spark, texts).select("doc_id", quality_rules.statistics("text").alias("c")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r["c"][n] for n in names) for r in rows} == {k: brute_counts(t) for k, t in enumerate(texts)}


def test_rules_reject_what_labels_show(spark):
    draw = random.Random(6)
    good = [" ".join(words(draw, 60)) for _ in range(150)]
    bad = [" ".join(w + "##$" for w in words(draw, 60)) for _ in range(150)]
    docs = documents(spark, [*good, *bad, "too short", None])
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300) if k % 2] + [(0, None), (9999, 1)], "doc_id long, quality int")
    rules = quality_rules.learn(docs, labels)
    kept = docs.select("doc_id", quality_rules.statistics("text").alias("c")).where(quality_rules.kept(rules, F.col("c")))
    assert rules and sorted(r["doc_id"] for r in kept.collect()) == list(range(150))
    assert quality_rules.learn(docs, labels.limit(0)) == []


# ------------------------------------------------------------ language

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ein und ber gen", "cc": "ção lhe nho que est"}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)

    def text(lang: str) -> str:
        parts = SYLLABLES[lang].split()
        return " ".join("".join(draw.choice(parts) for _ in range(draw.choice([1, 2, 3]))) for _ in range(60))

    langs = [draw.choice(list(SYLLABLES)) for _ in range(240)]
    rows = [(k, text(lang), lang) for k, lang in enumerate(langs)] + [(900, None, "aa"), (901, "words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id % 2 = 0"))
    tested = docs.where("doc_id % 2 = 1 and doc_id < 900").select("lang", model.identify("text").alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in tested) >= 0.95 * len(tested)
    odd = documents(spark, [None, "", "123 !?", "KA LO"]).orderBy("doc_id").select(model.identify("text").alias("f")).collect()
    assert [r["f"]["lang"] for r in odd] == ["und", "und", "und", "aa"] and [r["f"]["accepted"] for r in odd] == [False, False, False, True]
    noise = documents(spark, ["".join(draw.choice(string.ascii_lowercase + "  ") for _ in range(n)) for n in (120, 200, 400, 1500, 20_000) for _ in range(20)])
    assert noise.where(model.identify("text")["accepted"]).count() == 0
    clean = documents(spark, [text(lang)[:n].strip() for lang in SYLLABLES for n in (10, 45, 60, 100, 190, 300) for _ in range(10)] + [" ".join(text("bb") for _ in range(40))])
    assert clean.where(~model.identify("text")["accepted"]).count() == 0
    rare = language.learn(docs.unionByName(spark.createDataFrame([(950, "Ω ξ", "dd")], docs.schema)))
    assert set(rare.dictionaries) == {*SYLLABLES, "dd"}
    assert language.learn(docs.limit(0)).dictionaries == {}


# ------------------------------------------------------------ source mix


def test_mix_keeps_every_document_and_evens_sources(spark):
    draw = random.Random(8)
    texts = [" ".join(words(draw, 20)) for _ in range(600)] + [None, ""]
    sources = ["large"] * 500 + ["small"] * 90 + [None] * 10 + ["empty", "large"]
    rows = mixed(documents(spark, texts, sources), block_tokens=2000).select("doc.doc_id", "doc.source", "doc.key", "tokens", "pass", "block", "weight").collect()
    assert {r["doc_id"] for r in rows} == set(range(602))
    assert len({(r["doc_id"], r["pass"]) for r in rows}) == len(rows)
    total = sum(r["tokens"] for r in rows)
    for source in ("large", "small", None):
        own = [r for r in rows if r["source"] == source and r["tokens"]]
        assert math.isclose(sum(r["tokens"] for r in own) / total, own[0]["weight"], abs_tol=0.01)
    most, least = (sum(r["source"] == s for r in rows) / n for s, n in ((None, 10), ("large", 501)))
    assert 1.5 < most / least <= 2.1
    assert mixed(documents(spark, [])).count() == 0 and mixed(documents(spark, [None, ""])).count() == 2
