"""Phrase mining against counting every phrase in plain Python; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tripmart.llm import collocations

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_collocations(rows, least, covered, most):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, UPPER.lower()))):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            longer = (b for q, b in frequent.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} ")
            if any(100 * b >= covered * a for b in longer):
                continue
            cuts = ((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, place, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def made_up_texts(seed, count):
    draw = random.Random(seed)
    vocabulary = ["of", "The", "the", "new", "York", "City", "ünder", "İ", "x y", "\x00", "and"]
    for _ in range(count):
        words = [draw.choice(vocabulary[: draw.choice((3, 11))]) for _ in range(draw.randrange(40))]
        yield draw.choice(["en", None, "und", "de"]), "".join(w + draw.choice([" ", " ", "\t ", ". ", "\r\n", "?"]) for w in words)


@pytest.mark.parametrize("together, part, hot", [(2_000_000, 2**20, 1000), (50, 8, 3)])
def test_phrases_equal_those_of_a_plain_count(spark, monkeypatch, together, part, hot):
    monkeypatch.setattr(collocations, "TOGETHER", together)
    monkeypatch.setattr(collocations, "SLICE", part)
    monkeypatch.setattr(collocations, "HOT", hot)
    rows = [*made_up_texts(4, 150), (None, None), ("en", ""), ("fr", "one two"), ("en", "New York City. " * 30)]
    docs = spark.createDataFrame([(l, t, 1) for l, t in rows], "lang string, text string, score int").repartition(3)
    found = collocations.collocations(docs, "text", "lang", least=4, covered=80, most=25).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 80, 25)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, "text", "lang").count() == 0
