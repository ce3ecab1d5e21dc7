"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, score string, search int", "item_id long, text string, terms int"


def plain_terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(plain_terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    ranked = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + (50 * c.total() * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text)) if c[t]
            )
            scores += [(-score, i is None, i)] if score > 0 else []
        ranked += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[:2], s[2] or 0))[:k])]
    return ranked


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("é", "1", "on", "an", "İ")] + ["The", "the", "THE"] * 8
    text = lambda most: " ,".join(draw.choices(words, k=draw.randrange(1, most)))
    docs = [(i, text(60)) for i in range(700)] + [(i + 5000, "the aé, aé bon") for i in range(90)]
    docs += [(7, docs[7][1]), (None, docs[8][1]), (800, None), (801, ""), (802, "-- ?"), (803, "aé " * 4000), (804, "Straße\x00STRASSE")]
    items = [(i, text(25)) for i in range(12)] + [(20, None), (21, "!"), (22, "unseen"), (3, "the"), (23, text(400)), (None, "strasse aé")]
    return docs, items


@pytest.mark.parametrize("block, per_pass", [(64, 60), (4096, 500_000)])
def test_ranking_matches_plain_version(spark, tables, monkeypatch, block, per_pass):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", per_pass)
    docs, items = tables
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*row, "x", 1) for row in docs], DOCS).repartition(3),
        spark.createDataFrame([(*row, 1) for row in items], ITEMS), k=20,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_ranking(docs, items, 20), key=str)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(*row, "x", 1) for row in tables[0]], DOCS)
    items = spark.createDataFrame([(*row, 1) for row in tables[1]], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
