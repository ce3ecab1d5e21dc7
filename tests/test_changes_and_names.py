"""Similar texts against a comparison of all pairs, and value changes worked out by hand, on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.operators import similar
from ledgerline.plans import change_log, clean_reports, retail


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def names():
    draw = random.Random(11)
    words = ["High-Back", "Chair", "Paper", "Binder", "é", "Model 12", "Model 13", "w/", "&", "and", "Ring", "a", "7"]
    found = {" ".join(draw.choices(words, k=draw.randrange(1, 6))) for _ in range(60)}
    for name in sorted(found):
        for _ in range(3):
            chars = list(name)
            for _ in range(draw.randrange(1, 5)):
                at = draw.randrange(len(chars) + 1)
                chars[at : at + draw.randrange(2)] = draw.choice(["", "x", "é", " ", "-", "Q", "4"])
            found.add("".join(chars))
    return sorted(found | {"", "-", "x", "xy", "High-Back", "Highback", "HIGH BACK", "abcdefghijklmnop", "defghijklmnop", "abcdefghijklmnopqrs"})


@pytest.mark.parametrize("crowd", [3, 500])
def test_similar_names_match_all_pairs(spark, names, monkeypatch, crowd):
    monkeypatch.setattr(similar, "CROWD", crowd)
    core = {n: re.sub(r"[\x00-\x7f]", lambda c: c[0].lower() if c[0].isalnum() else "", n) for n in names}
    digits = {n: re.sub("[^0-9]", "", n) for n in names}
    expected = set()
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            distance = edit_distance(core[a], core[b])
            if digits[a] == digits[b] and distance <= 3:
                first, second = sorted((a, b), key=str.encode)
                expected.add((first, second, distance, 1 + names.index(first) % 3, 1 + names.index(second) % 3))
    lines = [(name,) for i, name in enumerate(names) for _ in range(1 + i % 3)] + [(None,)]
    found = clean_reports.similar_names(spark.createDataFrame(lines, "product_name string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_changed_values(spark):
    usual = {
        "row_id": "1", "order_id": "CA-2016-100001", "order_date": "01/05/2016", "ship_date": "01/07/2016", "ship_mode": "First Class",
        "customer_id": "AB-10001", "country": "United States", "state": "Maine", "city": "Bath", "postal_code": "04530", "region": "East",
        "product_id": "FUR-CH-10000001", "category": "Furniture", "sub_category": "Chairs", "product_name": "Chair", "sales": "1.50",
        "quantity": "2", "discount": "0.2", "profit": "-1",
    }
    given = [
        {},
        {"row_id": "2", "region": "---", "postal_code": "4530", "city": " Bath "},
        {"row_id": "2", "region": "---", "postal_code": "4530", "city": " Bath "},
        {"row_id": "3", "region": "", "state": "Iowa", "discount": "", "category": "Furni"},
        {"row_id": "4", "order_date": "1/5/2016", "ship_date": "", "sales": "$3", "quantity": " 4 ", "profit": "n/a"},
        {"row_id": "5", "product_name": " Highback   Chair w/ Arms", "ship_mode": "First Class "},
        {"row_id": "6", "product_name": "Pen  & Ink", "region": "West"},
    ]
    schema = ", ".join(f"{c} string" for c in retail.ORDER_COLUMNS)
    landing = spark.createDataFrame([tuple((usual | row)[c] for c in retail.ORDER_COLUMNS) for row in given], schema)
    found = change_log.line_changes(landing).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (2, "region", "---", "East"), (2, "postal_code", "4530", "04530"), (2, "city", " Bath ", "Bath"),
        (3, "region", "", "Unknown"), (3, "discount", "", "0"), (3, "category", "Furni", "Furniture"),
        (4, "order_date", "1/5/2016", None), (4, "ship_date", "", None), (4, "sales", "$3", "0"), (4, "profit", "n/a", "0"),
        (5, "product_name", " Highback   Chair w/ Arms", "High-Back Chair w/ Arms"), (5, "ship_mode", "First Class ", "First Class"),
        (6, "product_name", "Pen  & Ink", "Pen And Ink"),
    ], key=str)
