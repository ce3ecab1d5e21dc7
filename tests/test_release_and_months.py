"""Release checks and monthly summaries on made-up order lines."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

from ledgerline.plans import monthly
from ledgerline.sources.tables import new_run_dir
from tests.test_worked_rows import _lines


def test_periods_come_from_monthly_summaries(spark):
    draw = random.Random(9)
    given = [{
        "order_date": date(2015 + draw.randrange(3), draw.choice([1, 2, 5, 11]), draw.randrange(1, 28)), "category": draw.choice(["Furniture", "Technology"]),
        "customer_id": f"C{draw.randrange(900)}", "sales": Decimal(int(draw.paretovariate(1) * 500)) / 100, "discount_flag": draw.choice(["YES", "YES", "NO"]),
    } for _ in range(6000)]
    given += [{"order_date": None}, {"flag_percentiles": "x"}, {"order_date": date(2019, 4, 1), "category": None, "customer_id": "last"}]
    lines, path = _lines(spark, given), new_run_dir(spark, "months")
    early = monthly.add_months(lines.where("order_date < '2016-05-01'"), path)
    files = set(early.inputFiles())
    stored = monthly.add_months(lines, path)
    assert files < set(stored.inputFiles()) and stored.count() == monthly.summarize_months(lines).count()

    months = defaultdict(list)
    for row in given:
        day = row.get("order_date", 0)
        if day and row.get("discount_flag") != "NO" and "flag_percentiles" not in row:
            months[row["category"], day.year * 12 + day.month - 1].append(row)
    found = {(r.category, r.last_month): r for r in monthly.trailing_figures(stored).collect()}
    assert set(found) == {(c, f"{m // 12}-{m % 12 + 1:02}") for c, m in months}
    for category, month in months:
        rows = [row for m in range(month - 11, month + 1) for row in months.get((category, m), [])]
        result, sales = found[category, f"{month // 12}-{month % 12 + 1:02}"], sorted(row.get("sales", Decimal(10)) for row in rows)
        customers = len({row["customer_id"] for row in rows})
        assert (result.line_count, result.total_sales) == (len(rows), sum(sales))
        assert abs(result.customer_count - customers) <= max(1, 0.05 * customers)
        first, last = sales.index(result.median_sales) + 1, len(sales) - sales[::-1].index(result.median_sales)
        assert first - max(1, 0.02 * len(rows)) <= len(rows) / 2 <= last + max(1, 0.02 * len(rows))
