"""Web archives by round trip, and vector operators against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import top_products, vector_dedup, web_archive
from ledgerline.sources.tables import Workspace

VECTORS = "vec_id long, embedding array<float>, score string"


def test_pages_come_back(spark):
    copy = "<p>copied</p>" * 20
    pages = [(9, "http://a/b c", copy), (3, "http://a\r\nX: y", copy), (7, None, copy), (4, "u", None), (5, "u", ""), (6, "u", "short"), (8, "u", "short"), (None, "u", copy), (2, "u", "é" * 70_000)]
    table = spark.createDataFrame([(*page, 1) for page in pages], "page_id int, url string, html string, records int")
    work = Workspace(spark, "pages")
    packages = work.store(web_archive.write_archives(table, work.path("packages")), "written")
    found = web_archive.read_archives(packages).collect()
    expected = set()
    for page, _, html in pages:
        data, revisit = (html or "").encode(), html == copy and page != 3
        expected.add((None if page is None else str(page), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", "3" if revisit else None, None if revisit else data))
    assert {(r.page, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found} == expected
    assert len(found) == len(pages) and {r.url for r in found if r.page == "9"} == {"http://a/b%20c"}
    empty = work.store(web_archive.write_archives(table.limit(0), work.path("none")), "none")
    assert web_archive.read_archives(empty).collect() == []


def test_readers_grow_with_the_archives():
    assert [web_archive.reading_tasks(ranges, 8) for ranges in (0, 3, 100, 25_000)] == [1, 3, 8, 1562]


def test_directory_with_wide_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("b", b"second")
        package.comment = b"a comment"
    data = out.getvalue()
    members = web_archive._directory(pa.BufferReader(data))
    assert {name: data[at : at + size] for name, (at, size) in members.items()} == {"a": b"first", "b": b"second"}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 30])).astype("f4").tolist()) for i in range(400)]
    for group in range(5):
        center = rng.normal(size=8)
        rows += [(1000 + group * 50 + i, (center + rng.normal(size=8) * 0.03).astype("f4").tolist()) for i in range(40)]
    rows += [(50, rows[3][1]), (2000, None), (2050, [None] * 8), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8), (2200, [0.0] * 8), (2250, [1.0, 2.0]), (2251, [])]
    return rows


def test_top_products_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 64)
    usable = [(i, np.floor(256 * np.array(v, float))) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()]
    expected = []
    for n, (i, q) in enumerate(usable):
        if i % 50 == 0:
            scores = sorted((-int(q @ v), j) for m, (j, v) in enumerate(usable) if m != n and len(v) == len(q))
            expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:5])]
    table = spark.createDataFrame([(*row, "x") for row in vectors], VECTORS)
    assert sorted(map(tuple, top_products.top_products(table, "vec_id % 50 = 0").collect())) == sorted(expected)
    assert top_products.top_products(table.limit(0), "true").collect() == []


def test_top_products_over_many_shelves_and_teams(spark, monkeypatch):
    for name, value in {"BUCKET_ROWS": 16, "QUERY_ROWS": 8, "SHELF_BUCKETS": 3, "SHELVES": 2, "TEAM_BLOCKS": 2}.items():
        monkeypatch.setattr(top_products, name, value)
    rows = np.random.default_rng(3).normal(size=(300, 6)) * np.repeat([1, 300], 150)[:, None]  # the larger half needs doubles
    whole = np.floor(256 * rows.astype("f4").astype(float))
    table = spark.createDataFrame([(i, row.astype("f4").tolist(), "x") for i, row in enumerate(rows)], VECTORS)
    found = top_products.top_products(table, "vec_id % 3 = 0", k=4).collect()
    expected = []
    for i in range(0, 300, 3):
        scores = sorted((-int(whole[i] @ v), j) for j, v in enumerate(whole) if j != i)[:4]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("part_rows", [16, 2048])
def test_vector_groups_match_brute_force(spark, vectors, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    usable = [(i, np.array(v, float)) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    units = np.array([v / np.linalg.norm(v) for _, v in usable])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(*row, "x") for row in vectors], VECTORS)
    found = vector_dedup.near_duplicate_vectors(table).collect()
    assert len(found) == len(vectors)
    count = sum(r.n_links for r in found)
    assert 0.95 * linked.sum() <= count <= linked.sum()
    most = {}
    for (i, _), n in zip(usable, linked.sum(axis=1)):
        most[i] = max(most.get(i, 0), n)
    assert all(r.n_links <= most.get(r.vec_id, 0) for r in found)
    groups = {r.vec_id: r.component_id for r in found}
    assert sum(groups[1000 + g * 50 + i] == 1000 + g * 50 for g in range(5) for i in range(40)) >= 190
    assert vector_dedup.near_duplicate_vectors(table.where("vec_id >= 2000 and vec_id < 2250")).where("n_links > 0 or not kept").count() == 0
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).collect() == []


def test_rare_pairs_are_found_without_a_pair_in_the_sample(spark):
    rng = np.random.default_rng(3)
    units, aside = rng.normal(size=(2, 3000, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = aside[:300] - (aside[:300] * units[:300]).sum(axis=1, keepdims=True) * units[:300]
    partners = 0.951 * units[:300] + (1 - 0.951**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.concatenate([units, partners])
    linked = np.count_nonzero(rows @ rows.T >= 0.95) - len(rows)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = vector_dedup.near_duplicate_vectors(table, sample_rows=150, cell_rows=4).agg({"n_links": "sum"}).first()[0]
    assert 0.97 * linked <= found <= linked


def test_each_width_has_an_index(spark):
    """Near copies in two wide groups, and one pair among a handful of vectors of a third width."""
    rng, rows = np.random.default_rng(5), []
    for width, pairs in ((16, 300), (8, 200), (3, 1)):
        first = rng.normal(size=(pairs, width))
        rows += [vector for pair in zip(first.tolist(), (first * 1.5 + 1e-4).tolist()) for vector in pair]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), cell_rows=8)
    groups = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    for start, end in ((0, 600), (600, 1000), (1000, 1002)):
        assert sum(groups[i][0] >= 1 and groups[i][1] <= i - i % 2 for i in range(start, end)) >= 0.98 * (end - start)


def test_copies_of_a_vector_are_counted(spark):
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(10, 3010)] + [(3, [1.0, 2.0, 0.51]), (4, [2.0, -1.0, 0.0]), (None, [1.0, 2.0, 0.5])]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    assert links == {i: (3001, 3, False) for i in range(10, 3010)} | {3: (3001, 3, True), 4: (0, 4, True), None: (3001, 3, False)}
