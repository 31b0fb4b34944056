"""Source divergence against plain counting with Python integers."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesdeck.llm import divergence
from salesdeck.llm.divergence import shares, source_divergence
from tests.conftest import tables_dir


def plain_divergence(docs, top: int = 200) -> set[tuple]:
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        used[lang or ""].update(terms.keys())
        counts[lang or "", source or ""].update(terms)
    rows = set()
    for lang in used:
        kept = sorted(t for t, n in used[lang].items() if n >= 3)
        groups = {s: {t: c[t] for t in kept} for (own, s), c in counts.items() if own == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def share(group, t):
            return 1 + 10**9 * (group[t] + 1) // (sum(group.values()) + len(kept))

        p = {s: {t: share(g, t) for t in kept} for s, g in groups.items()}
        q = {t: share(whole, t) for t in kept}
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t])**2 // q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                         if part == "pair" or rank <= top}
    return rows


@pytest.mark.parametrize("terms, cells", [(20_000, 2_000_000), (50, 40)])
def test_landed_documents(spark, monkeypatch, terms, cells):
    monkeypatch.setattr(divergence, "SHARD_TERMS", terms)
    monkeypatch.setattr(divergence, "MATRIX", cells)
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    if terms == 50:
        docs = docs.where("length(text) < 400")
    got = [tuple(r) for r in source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()]
    want = plain_divergence(docs.select("lang", "source", "text").collect())
    assert len(got) == len(want) and set(got) == want


# Made up for the test: empty texts, a source without terms, ties and a language without common terms.
ROWS = [("en", "a", "Cat cat dog"), ("en", "a", "cat"), ("en", "b", "dog DOG Été dog"), ("en", "b", "cat-dog_Été"), ("en", "b", "Été"),
        ("en", None, None), ("en", "c", "123 ..."), (None, "a", "x"), (None, "b", ""), ("fr", "a", "a" * 200_000 + " b")]


def test_sources_without_terms(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, source string, text string, item int")
    got = source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(ROWS)
    assert source_divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_for_any_count():
    for count, total in [(0, 1), (10**15, 10**15 + 7), (123_456_789_012, 9 * 10**15), (5, 6)]:
        assert int(shares(np.array([count]), np.array(total))[0]) == 1 + 10**9 * (count + 1) // total
