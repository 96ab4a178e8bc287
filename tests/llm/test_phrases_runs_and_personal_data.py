"""Phrase mining, periodic runs and personal data against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from skyfold.llm.periodic_runs import periodic_runs
from skyfold.llm.personal_data import personal_data
from skyfold.llm.phrases import phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Further columns carry names that the operators use themselves.
DOCS = "doc_id long, lang string, text string, spans string, runs long, phrase string, a string"


def documents(spark, rows: list[tuple[str | None, str | None]]):
    return spark.createDataFrame([(k, lang, text, "x", k, None, "a") for k, (lang, text) in enumerate(rows)], DOCS).repartition(3)


# ------------------------------------------------------------ phrases


def best_phrases(rows, top: int, least: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(own)
            counts[lang].update(tuple(own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and 2 * b >= a and p in (q[:2], q[1:]) for q, b in often.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "least"), [(2000, 10), (7, 3), (40, 2)])
def test_phrases_match_a_full_count(spark, top, least):
    draw = random.Random(3)
    known = ["a", "B", "c", "É", "d-e", "f", "g h", "i", *(f"w{i}" for i in range(30))]

    def text() -> str:
        return "".join(draw.choice(known[: draw.choice([4, 8, 38])]) + draw.choice([" "] * 9 + ["\t", ". ", ",", "\n", "  ", "!?"]) for _ in range(draw.randint(0, 200)))

    rows = [(draw.choice(["en", "fr", None, "und"]), text()) for _ in range(120)]
    rows += [("en", None), ("xx", ""), ("yy", ". , !")] + [("en", "new york city hall")] * 30
    assert sorted(tuple(r) for r in phrases(documents(spark, rows), top, least).collect()) == best_phrases(rows, top, least)


def test_no_texts_have_no_phrases(spark):
    assert phrases(documents(spark, [])).count() == 0


# ------------------------------------------------------------ periodic runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smallest = not any(all(words[t] == words[t + p] for t in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and smallest:
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_period(spark):
    draw = random.Random(1)
    texts: list[str | None] = [None, "", " \n ", "a " * 5, "A " * 6, "a\tb\n" * 40, "ä ß " * 9, "x" * 50_000, "one two three " * 3000]
    for _ in range(400):
        own: list[str] = []
        for _ in range(draw.randint(0, 6)):
            base = [draw.choice("abc") for _ in range(draw.randint(1, 7))]
            own += (base * 8)[: draw.randint(1, len(base) * 7)] if draw.random() < 0.6 else [draw.choice("abcdefgh") for _ in range(draw.randint(0, 9))]
        texts.append(" ".join(own))
    got = {r["doc_id"]: r for r in periodic_runs(documents(spark, [("en", t) for t in texts])).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 9000, 3)] if k == 8 else all_runs(own)
        assert [tuple(r) for r in got[k]["runs"]] == runs, text
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[k]["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert got[k]["n_words"] == len(own)
    assert periodic_runs(documents(spark, [])).count() == 0


# ------------------------------------------------------------ personal data


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def main_spans(text: str) -> list[tuple[int, int, str]]:
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), place, m.end(), kind) for place, (kind, pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_personal_data_matches_plain_patterns(spark):
    # All addresses and numbers here are made up for the test.
    draw = random.Random(5)
    parts = ["a@b.c", "_d@e.f", "x.y@mail.example.com", "@", ".", "1.2.3.4", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713",
             "+", "12", " ", " ", " ", "-", "é", "😀", "word", "5500005555555559", "(", "\n", "123-45-6789"]
    texts: list[str | None] = [None, "", "x" * 50_000, "a@b" + ".c" * 20_000, "1 " * 30_000, "1.2.3.4 " * 2000]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randint(1, 30))) for _ in range(600)]
    got = {r["doc_id"]: r["spans"] for r in personal_data(documents(spark, [("en", t) for t in texts])).collect()}
    for k, text in enumerate(texts):
        own = [(s["start"], s["end"], s["kind"]) for s in got[k] if s["kind"] not in ("iban", "ssn")]
        assert own == main_spans(text or ""), text
        assert all(s["found"] == text[s["start"] : s["end"]] and 0 <= s["score"] <= 1 for s in got[k])
    assert personal_data(documents(spark, [])).count() == 0


def test_accounts_need_their_remainder_and_security_numbers_a_word_nearby(spark):
    # Published example numbers.
    texts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "GB82WEST12345698765433", "SSN: 123-45-6789", "part 123-45-6789"]
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data(documents(spark, [("en", t) for t in texts])).collect()}
    assert [got[k] for k in range(5)] == [["iban"], ["iban"], [], ["ssn"], []]
