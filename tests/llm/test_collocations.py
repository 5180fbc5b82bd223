"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cambio.llm import collocations as C
from cambio.session import ship_code


def _plain(rows, longest=4, at_least=30, covered=80, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        scored = []
        for p, a in found.items():
            holders = [
                q for q in found
                if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) and 100 * found[q] >= covered * a
            ]
            if not holders:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, p.decode(), -a, l, r, total[lang], -s))
    return sorted(out)


def _docs(spark, rows):
    ship_code(spark)
    return spark.createDataFrame(rows, "text string, lang string, found int, size int")


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = ["The", "new", "york", "times", "über", "naïve", "a", "of", "#1", "東京", "x-y"]
    glue = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ; ", " ", "\x0b"]
    rows = []
    for i in range(500):
        words = rng.choices(vocabulary, weights=[9, 5, 5, 3, 2, 2, 6, 6, 1, 1, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice(glue) for w in words)
        rows.append((text, rng.choice(["en", "de", "und", None]), 1, 1))
    rows += [(None, "en", 1, 1), ("", None, 1, 1), ("?!.", "fr", 1, 1)] + [("New York times of a naïve x-y", "en", 1, 1)] * 40
    rows += [(" ".join(rng.choices(vocabulary, k=30_000)), "long", 1, 1)]
    got = sorted(tuple(r) for r in C.collocations(_docs(spark, rows)).collect())
    want = _plain([r[:2] for r in rows])
    assert len(want) > 100
    assert got == want
    few = sorted(tuple(r) for r in C.collocations(_docs(spark, rows), longest=3, at_least=50, covered=60, top=7).collect())
    assert few == _plain([r[:2] for r in rows], longest=3, at_least=50, covered=60, top=7)


def test_no_documents_give_no_phrases(spark):
    assert C.collocations(_docs(spark, [])).count() == 0
    assert C.collocations(_docs(spark, [(None, None, None, None)])).count() == 0


def test_merged_counters_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    truth, counters, at_least = Counter(), C.Counters(capacity=400), 30
    parts = []
    for _ in range(20):  # 12,000 occurrences: any key found 30 times or more must survive
        part = np.concatenate([rng.integers(0, 40, 300), rng.integers(0, 100_000, 300)])
        truth.update(part.tolist())
        parts.append(np.unique(part, return_counts=True))
    for keys, counts in parts:
        counters.add(keys, counts)
    assert counters.lost > 0
    left = set(counters.reaching(at_least).tolist())
    assert {k for k, n in truth.items() if n >= at_least} <= left
    assert len(left) < 60


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 255, 256, 65_536, 2**32 - 1])
    assert C.unpack(C.pack(numbers)).tolist() == numbers.tolist()
    assert C.Phrases(pa.array([], pa.string())).of_length(2)[0].size == 0
