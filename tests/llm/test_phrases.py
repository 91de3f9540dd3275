"""Collocations against a plain count of all phrases, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import phrases, quotient_filter

SCHEMA = "doc_id bigint, text string, lang string, id int, count int"


def plainly(texts, least, top):
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= f[p[i:j]]}
        ranked = []
        for p in known.keys() - inside:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sent", [(phrases.WORDS_SENT, phrases.PHRASES_SENT), (0, 0)], ids=["sent to all tasks", "joined"])
def test_phrases_are_those_of_a_plain_count(spark, sent):
    choose = random.Random(2)
    words = ["red", "Red", "blue", "ünder", "\x1codd", "on", "a", "the", "the", "very long road", "a, b", "x.\ty", "  ", "\n", "rare%d"]
    texts = [(choose.choice(["en", "de", None]), " ".join(choose.choices(words, k=choose.randint(0, 60))).replace("%d", str(i))) for i in range(300)]
    texts += [("en", None), ("en", ""), ("fr", "one word here"), ("en", "the very long road " * 2000)]
    docs = spark.createDataFrame([(1, text, lang, 0, 0) for lang, text in texts], SCHEMA).repartition(3)
    got = phrases.collocations(docs, F.col("text"), F.col("lang"), least=7, top=40, sent=sent)
    assert sorted(map(tuple, got.collect())) == plainly(texts, 7, 40)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA), F.col("text"), F.col("lang")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 34, 62])
def test_filters_give_back_what_they_hold(bits):
    random_numbers = np.random.default_rng(bits)
    numbers = random_numbers.integers(0, 1 << bits, 5000, dtype="uint64")
    mixed = quotient_filter.Permutation(bits)
    assert (mixed.restored(mixed.shuffled(numbers)) == numbers).all()
    distinct, counts = quotient_filter.tally(numbers, random_numbers.integers(1, 1000, 5000))
    read = quotient_filter.read_filter(*quotient_filter.write_filter(distinct, counts, bits), bits)
    assert (read[0] == distinct).all() and (read[1] == counts).all()
