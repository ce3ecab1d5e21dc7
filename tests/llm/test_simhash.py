"""Near-duplicate detection against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.components import connected_components
from ledgerline.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicates, simhash
from ledgerline.operators import joins
from ledgerline.sources.tables import Workspace

DOCS = "doc_id long, text string, component_id string"


def _brute_components(rows, distance):
    prints = [simhash(text) & (1 << 64) - 1 for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                group = [group[b] if g == group[a] else g for g in group]
    return {
        (row[0], prints[i] - (prints[i] >> 63 << 64), min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None))
        for i, row in enumerate(rows)
    }


def _texts():
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(300)) for _ in range(6)]
    rows = []
    for text in base:
        words = text.split()
        for _ in range(12):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "new"
            rows.append(" ".join(changed))
    rows += [None, "", " \t\n", "one", "ONE", "one two", base[0], base[0], "\u00a0", "word " * 70_000, "\u0130 \u212a"]
    return [(i * 3, text) for i, text in enumerate(rows)] + [(None, "one"), (None, "alone without id"), (6, "repeated id")]


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 1), (2, 256), (3, 256)])
def test_components_match_brute_force(spark, distance, bucket_limit):
    rows = _texts()
    docs = spark.createDataFrame([(*row, "other") for row in rows], DOCS)
    found = near_duplicates(docs, max_distance=distance, bucket_limit=bucket_limit).collect()
    assert len(found) == len(rows)
    assert {tuple(row) for row in found} == _brute_components(rows, distance)


def test_links_of_random_neighbours(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(40):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(10)}
    values = [p - (p >> 63 << 64) for p in prints]
    expected = {frozenset((a, b)) for a in values for b in values if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for limit in (1, 256):
        pairs = fingerprint_links(table, 2, Workspace(spark, "links"), limit).collect()
        assert {frozenset(pair) for pair in pairs} == expected


def test_known_fingerprint():
    import xxhash

    assert simhash("A b\tC") & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b c", seed=42)
    assert simhash(None) == simhash(" ") == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {tuple(r) for r in connected_components(links, Workspace(spark, "chain")).collect()}
    assert found == {(i, 0) for i in range(201)} | {(500, 500), (501, 500)}


def test_keep_one_row_per_group(spark):
    rows = [(5, "same words here now", "x"), (2, "same words here now", "y"), (2, "same words here now", "y"), (9, None, "z"), (8, "", "z"), (None, "same words here now", "n"), (None, "only without id", "n"), (4, "another text altogether", "w")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[4], rows[6], rows[7]], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates(docs).collect() == []
    assert keep_one_per_group(docs).collect() == []


def test_rows_of_a_very_common_text_are_split_and_kept(spark, monkeypatch):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "DEFAULT_ROWS_PER_TASK", 50)
    texts = [(i, "one text that very many rows repeat word for word") for i in range(700)] + [(i, f"text {i} of its own") for i in range(700, 900)]
    docs = spark.createDataFrame(texts + texts[:300], "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert len(found) == 1200
    assert {row.component_id for row in found if row.doc_id < 700} == {0}
    assert sorted(row.doc_id for row in found) == sorted(i for i, _ in texts + texts[:300])
