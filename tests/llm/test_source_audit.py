"""Differences between sources against a plain version that goes through every term for every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import source_audit


def plain_audit(docs: list[tuple], least_docs: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = set()
    for lang, holders in held.items():
        kept = [t for t, n in holders.items() if n >= least_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def share(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, own in shares.items():
            pairs = [(-sum(f(own[t], other[t]) for t in kept), o) for o, other in shares.items() if o != s]
            terms = [(-f(own[t], whole[t]), t) for t in kept if groups[s][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                rows |= {(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("held, block", [(50, 40), (400_000, 4_000_000)])
def test_differences_match_plain_version(spark, monkeypatch, held, block):
    monkeypatch.setattr(source_audit, "HELD_TERMS", held)
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", block)
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("é", "on", "An", "\U0001f600", "ß", "x")] + ["the"] * 9
    docs = [(" 3".join(draw.choices(words, k=draw.randrange(1, 40))), draw.choice(["en", "de", None]), draw.choice("pqrs")) for _ in range(300)]
    docs += [docs[0]] * 40 + [("the " * 5000, "en", "p"), (None, "en", "empty"), ("", "en", None), ("rare words", "fr", "p"), ("12 !", "fr", "q"), (None, None, None)]
    table = spark.createDataFrame([(*row, 1) for row in docs], "text string, lang string, source string, value int").repartition(3)
    found = source_audit.compare_sources(table)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = found.collect()
    assert set(map(tuple, rows)) == plain_audit(docs, 10) and len(rows) == len(set(rows))
    assert source_audit.compare_sources(table.limit(0)).collect() == []


def test_range_key_does_not_grow_with_the_sources(spark):
    counts = "transform(sequence(1, {}), i -> named_struct('source', i, 'count', 7L))"
    few, many = (
        spark.sql(f"SELECT 0 AS lang, {counts.format(n)} AS counts").select(*source_audit._range_key()).first() for n in (5, 5000)
    )
    assert few[:2] == many[:2] and len(many[1]) == source_audit.RANGE_COUNTS


def test_shares_are_exact_for_large_corpora():
    words, terms = 7 * 10**15, 10**9
    counts = np.array([0, 1, 10**14 + 3, words])
    assert source_audit.shares(counts, words, terms).tolist() == [1 + 10**9 * (int(c) + 2) // (words + 2 * terms) for c in counts]
