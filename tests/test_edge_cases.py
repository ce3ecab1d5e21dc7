"""Hand-worked edge cases for the repair, check and identity operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.calendar import monday_week
from ledgerline.functions.parse import digits_padded, plain_decimal_or_zero, strict_date
from ledgerline.operators import checks, dedup, gaps, identity, outliers, relations, repair, tokens
from ledgerline.plans import retail


def _one_col(spark, values, name="v", type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_}")


def test_postal_codes_are_padded_not_truncated(spark):
    df = _one_col(spark, ["501", "123456", "", "0501", "12a"])
    got = [r[0] for r in df.select(digits_padded("v", 5)).collect()]
    assert got == ["00501", "123456", "00000", "00501", "00000"]


def test_dates_need_padded_real_days(spark):
    df = _one_col(spark, ["01/05/2017", "1/5/2017", "02/30/2017", "02/29/2016", " 01/05/2017", ""])
    got = [r[0] for r in df.select(strict_date("v")).collect()]
    assert got == [dt.date(2017, 1, 5), None, None, dt.date(2016, 2, 29), None, None]


def test_amounts_round_half_away_and_bad_text_is_zero(spark):
    df = _one_col(spark, ["12.345", "-12.345", "$5.00", "1,200.00", "n/a", "", "7"])
    got = [r[0] for r in df.select(plain_decimal_or_zero("v")).collect()]
    assert got == [Decimal("12.35"), Decimal("-12.35"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("7.00")]


def test_two_replace_passes_leave_long_runs(spark):
    names = ["a  b", "a   b", "a    b", "a     b", "  a  "]
    df = _one_col(spark, names, "product_name")
    got = [r[0] for r in repair.collapse_spaces(df, ["product_name"], passes=2).collect()]
    assert got == ["a b", "a b", "a b", "a  b", "a"]


def test_first_matching_rewrite_wins_and_case_only_matters_for_replacing(spark):
    names = ["Highback Chair & Mat", "highback Chair & Mat", "Box w/o Lid", "Box w/Lid", "Plain"]
    df = _one_col(spark, names, "product_name")
    got = [r[0] for r in repair.rewrite_text(df, "product_name", retail.NAME_REWRITES).collect()]
    assert got == ["High-Back Chair & Mat", "highback Chair & Mat", "Box Without  Lid", "Box With Lid", "Plain"]


def test_business_rules_label_and_delete(spark):
    rows = [
        (1, Decimal("10"), 1, Decimal("0"), Decimal("10")),
        (2, Decimal("10"), 1, Decimal("0"), Decimal("-10")),
        (3, Decimal("10"), 1, Decimal("0"), Decimal("10.01")),
        (4, Decimal("10"), 1, Decimal("0"), Decimal("-10.01")),
        (5, Decimal("10"), 1, Decimal("1.5"), Decimal("1")),
        (6, Decimal("0"), 1, Decimal("0.5"), Decimal("0")),
        (7, Decimal("0"), 1, Decimal("1.0"), Decimal("0")),
    ]
    df = spark.createDataFrame(rows, "row_id long, sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)")
    labels = dict(checks.classify_invalid(df, retail.business_rules()).select("row_id", "label").collect())
    assert labels == {1: "Data OK", 2: "Data OK", 3: "INVALID profit > sales", 4: "INVALID profit < -sales",
                      5: "INVALID discount < 0", 6: "INVALID Sales", 7: "Data OK"}
    kept, removed = checks.drop_invalid(df, retail.business_rules(keep_discount_above_one=True))
    assert sorted(r[0] for r in removed.select("row_id").collect()) == [3, 4, 6]
    kept, removed = checks.drop_invalid(df, retail.business_rules(keep_discount_above_one=False))
    assert sorted(r[0] for r in removed.select("row_id").collect()) == [3, 4, 5, 6]


def test_gaps_are_listed_and_explained_by_latest_record(spark):
    ids = spark.createDataFrame([(1,), (2,), (5,), (9,)], "id long")
    runs = sorted(tuple(r) for r in gaps.id_gap_ranges(ids, bucket_width=4).collect())
    assert runs == [(3, 4, 2), (6, 8, 3)]
    runs = sorted(tuple(r) for r in gaps.id_gap_ranges(ids, bucket_width=2, fanout=1 << 16).collect())
    assert runs == [(3, 4, 2), (6, 8, 3)]
    # Made-up audit records for the test.
    audit = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 3, "a", "old", "s"), (2, dt.datetime(2020, 1, 2), 3, "a", "new", "s"),
         (3, dt.datetime(2020, 1, 2), 40, "a", "far", "s")],
        "log_id long, logged_at timestamp, row_id long, attribute string, reason string, solution string",
    )
    got = [tuple(r) for r in gaps.explain_id_gaps(ids, audit).collect()]
    assert got == [(3, "a", "new", "s")]


def test_gap_summary_counts_every_digit_length(spark):
    ids = spark.createDataFrame([(1,), (5,), (12,)], "id long")
    got = {r[0]: tuple(r[1:]) for r in gaps.id_gap_summary(ids).collect()}
    assert got == {1: (9, 2, 7), 2: (3, 1, 2), None: (12, 3, 9)}


def test_peer_imputation_takes_smallest_donor_or_keeps_marker(spark):
    rows = [(1, "S", "1", "West"), (2, "S", "1", "East"), (3, "S", "1", "Unknown"), (4, "T", "2", "Unknown")]
    df = spark.createDataFrame(rows, "row_id long, state string, postal_code string, region string")
    got = dict(relations.impute_from_peers(df, "region", ["state", "postal_code"], "Unknown").select(
        "row_id", "region").collect())
    assert got == {1: "West", 2: "East", 3: "East", 4: "Unknown"}


def test_duplicates_keep_smallest_id_once(spark):
    rows = [(9, "x"), (10, "x"), (11, "x"), (9, "x"), (12, "y"), (13, None), (14, None)]
    df = spark.createDataFrame(rows, "row_id long, v string")
    status = sorted(tuple(r) for r in dedup.duplicate_status(df, ["v"], "row_id").collect())
    assert status == [(9, "kept"), (9, "removed"), (10, "removed"), (11, "removed"), (12, "kept"),
                      (13, "kept"), (14, "removed")]
    groups = sorted(tuple(r) for r in dedup.duplicate_groups(df, ["v"], "row_id").collect())
    assert groups == [(9, 4, "9,9,10,11"), (13, 2, "13,14")]


def test_identity_ties_and_suffixes(spark):
    rows = [(1, "A", "X"), (2, "A", "X"), (3, "A", "Y"), (4, "B", "X"), (5, "C", "Z"), (6, "C", "W")]
    df = spark.createDataFrame(rows, "row_id long, product_name string, product_id string")
    m = {r[0]: (r[1], r[2]) for r in identity.product_identity_map(df, "product_name", "product_id").collect()}
    assert m == {"A": ("X", "X_1"), "B": ("X", "X_2"), "C": ("W", "W")}


def _bounds(spark, values, band_limit=1_000_000):
    df = spark.createDataFrame([("g", i, float(v) if v is not None else None) for i, v in enumerate(values)],
                               "sub_category string, row_id long, value double")
    long = df.select("sub_category", "row_id", F.lit("m").alias("metric"), "value")
    return outliers.percentile_bounds(long, ["sub_category"], band_limit=band_limit).collect()[0]


def test_floor_rank_percentiles(spark):
    r = _bounds(spark, range(1, 251))
    assert (r["n"], r["p01"], r["p99"]) == (250, 2.0, 247.0)
    r = _bounds(spark, range(1, 51))
    assert (r["p01"], r["p99"]) == (None, 49.0)
    r = _bounds(spark, [7])
    assert (r["p01"], r["p99"]) == (None, None)
    r = _bounds(spark, [None, None, 3, 1, 2] * 40)
    assert (r["p01"], r["p99"]) == (None, 3.0)


def test_banded_percentiles_equal_window_percentiles(spark):
    values = [i % 97 + (i % 7) * 0.25 for i in range(5000)] + [None] * 30 + [1e9, -1e9]
    exact = _bounds(spark, values, band_limit=10_000_000)
    banded = _bounds(spark, values, band_limit=40)
    assert (exact["p01"], exact["p99"]) == (banded["p01"], banded["p99"])


def test_percentiles_of_distinct_values_keep_only_those_near_the_bounds(spark, monkeypatch):
    def all_values(*args):
        raise AssertionError("the values far from both bounds are not needed")

    monkeypatch.setattr(outliers, "value_counts", all_values)
    r = _bounds(spark, [(i * 7919) % 20_000 for i in range(20_000)] + [None] * 100, band_limit=1_000)
    assert (r["n"], r["p01"], r["p99"]) == (20_100, 100.0, 19_798.0)


def test_outlier_label_slots(spark):
    rows = [(i, "g", Decimal(i), 1, Decimal("0")) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "row_id long, sub_category string, sales decimal(10,2), quantity int, profit decimal(10,2)")
    long = outliers.population_long(df, ["sub_category"], "row_id", {"sales": F.col("sales")})
    bounds = outliers.percentile_bounds(long, ["sub_category"])
    out = dict(outliers.outlier_label(df, bounds, ["sub_category"], {"unit_price": F.lit(1.0), "sales": F.col("sales")},
                                      F.lit(True)).select("row_id", "flag_percentiles").collect())
    assert out[300] == "-,HIGH_OUTLIER sales"
    assert out[1] == "-,LOW_OUTLIER sales"
    assert out[150] == "OK"


def test_monday_weeks(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 1, 2),), (dt.date(2018, 12, 31),)], "d date")
    assert [r[0] for r in df.select(monday_week("d")).collect()] == [0, 1, 53]


def test_discount_bands(spark):
    df = _one_col(spark, [Decimal(x) for x in ("0", "0.20", "0.21", "0.60", "0.61", "-0.10", "1.50")], "d", "decimal(4,2)")
    got = [r[0] for r in df.select(retail.discount_band(F.col("d"))).collect()]
    assert got == ["0%", "0-20%", "20-40%", "40-60%", ">60%", "0-20%", ">60%"]


def test_tokens(spark):
    names = [" ".join(f"w{i}" for i in range(16)), "a  b", ""]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "row_id long, product_name string")
    got = tokens.tokenize_words(df, "row_id", "product_name").groupBy("row_id").count().collect()
    assert dict(tuple(r) for r in got) == {0: 15, 1: 2, 2: 1}


def test_packed_place_split(spark):
    df = _one_col(spark, ["Texas;Austin", "Ohio;A;B", "NoSep", ""], "state_city")
    got = [tuple(r) for r in repair.split_packed_column(df, "state_city", ";", ("state", "city")).collect()]
    assert got == [("Texas", "Austin"), ("Ohio", "A;B"), ("", "NoSep"), ("", "")]


def test_approximate_bounds_stay_within_rank_error(spark, mid_dir):
    from ledgerline.plans import clean_reports

    df = retail.clean_snapshot(spark, mid_dir)
    long = clean_reports.population(df)
    approx = {(r["sub_category"], r["metric"]): r for r in
              outliers.approx_percentile_bounds(long, ["sub_category"]).collect()}
    values = {}
    for r in long.collect():
        values.setdefault((r["sub_category"], r["metric"]), []).append(r["value"])
    for key, vals in values.items():
        n = len(vals)
        ordered = sorted(vals, key=lambda v: (v is not None, v if v is not None else 0.0))
        for name, target in (("p01", n // 100), ("p99", 99 * n // 100)):
            got = approx[key][name]
            if got is None:
                assert target == 0 or ordered[target - 1] is None
                continue
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n, (key, name)


def test_contract_raises_or_quarantines(spark):
    from ledgerline.operators.contract import ContractViolation, enforce_contract

    rows = [(1, "US-2014-000001"), (2, "US-2014-00002"), (2, "US-2014-000003")]
    df = spark.createDataFrame(rows, "row_id long, order_id string")
    contract = checks_contract()
    try:
        enforce_contract(df, contract, "row_id")
        raised = False
    except ContractViolation:
        raised = True
    assert raised
    accepted, violations = enforce_contract(df, contract, "row_id", on_fail="quarantine")
    assert [r[0] for r in accepted.collect()] == [1]
    got = sorted((r[0], tuple(r[1])) for r in violations.collect())
    assert got == [(2, ("order_id_length", "row_id_unique")), (2, ("row_id_unique",))]
    clean = df.filter("row_id = 1")
    assert enforce_contract(clean, contract, "row_id")[0].count() == 1


def checks_contract():
    from ledgerline.operators.contract import Contract

    return Contract(unique=["row_id"], required=["row_id", "order_id"], lengths={"order_id": 14})


def test_large_counts_expand_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 2), ("c", 1)], "k string, n long")
    got = dedup.expand_counts(df, "n", chunk=3).groupBy("k").count().collect()
    assert dict(tuple(r) for r in got) == {"a": 7, "b": 2, "c": 1}


def test_hot_key_join_equals_plain_join(spark):
    from ledgerline.operators.joins import hot_key_join

    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)], "row_id long, k string")
    big = big.union(spark.createDataFrame([(9999, None)], "row_id long, k string"))
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), ("k3", 4)], "k string, v int")
    for how in ("left", "inner"):
        plain = sorted(tuple(r) for r in big.join(small, ["k"], how).select("row_id", "k", "v").collect())
        split = hot_key_join(big, small, ["k"], how, F.xxhash64("row_id"), rows_per_task=50)
        assert sorted(tuple(r) for r in split.select("row_id", "k", "v").collect()) == plain


def test_signed_integer_codes_print_like_printf(spark):
    from ledgerline.functions.parse import integer_code_padded

    df = _one_col(spark, ["501", "-12", "+7", "", "1.5", "00000123456"])
    got = [r[0] for r in df.select(integer_code_padded("v", 5)).collect()]
    assert got == ["00501", "-0012", "00007", "00000", "00000", "123456"]


def test_banded_percentiles_on_skewed_groups(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        rows.append(("heavy", i, rng.paretovariate(1.1) * (1 if i % 2 else -1)))
        rows.append(("ties", i, float(rng.randint(0, 5))))
        rows.append(("hot", i, 42.0 if i % 3 == 0 else rng.uniform(0, 100)))
        rows.append(("nulls", i, None if i % 4 == 0 else rng.gauss(0, 1)))
    rows += [("tiny", 0, 1.0), ("tiny", 1, None)]
    df = spark.createDataFrame(rows, "sub_category string, row_id long, value double")
    long = df.select("sub_category", "row_id", F.lit("m").alias("metric"), "value")
    exact = {r["sub_category"]: (r["n"], r["p01"], r["p99"])
             for r in outliers.percentile_bounds_window(long, ["sub_category"]).collect()}
    banded = {r["sub_category"]: (r["n"], r["p01"], r["p99"])
              for r in outliers.percentile_bounds(long, ["sub_category"], band_limit=5).collect()}
    assert banded == exact


def test_gap_runs_for_sparse_ids_match_a_scan(spark):
    import random

    rng = random.Random(3)
    values = sorted({rng.randint(1, 5000) for _ in range(700)} | {9_000_000_000_000, 9_000_000_000_002})
    ids = spark.createDataFrame([(v,) for v in values], "id long")
    want, prev = [], 0
    for v in values:
        if v - prev > 1:
            want.append((prev + 1, v - 1, v - prev - 1))
        prev = v
    for width, fanout in ((8, 1 << 8), (1 << 20, 1 << 10)):
        got = sorted(tuple(r) for r in gaps.id_gap_ranges(ids, bucket_width=width, fanout=fanout).collect())
        assert got == want


def test_hash_collisions_are_resolved_exactly(spark):
    # NULLs in different columns give the same 64-bit tuple hash; the rows still differ.
    rows = [(1, "a", None), (2, None, "a"), (3, "a", None), (4, "b", "c")]
    df = spark.createDataFrame(rows, "row_id long, x string, y string")
    status = sorted(tuple(r) for r in dedup.duplicate_status(df, ["x", "y"], "row_id").collect())
    assert status == [(1, "kept"), (2, "kept"), (3, "removed"), (4, "kept")]
    counts = tuple(dedup.duplicate_count(df, ["x", "y"]).collect()[0])
    assert counts == (4, 3, 1)
    groups = [tuple(r) for r in dedup.duplicate_groups(df, ["x", "y"], "row_id").collect()]
    assert groups == [(1, 2, "1,3")]


def test_groups_of_only_nulls_give_null_bounds(spark):
    df = spark.createDataFrame([("g", 1, None), ("g", 2, None), ("h", 3, 1.0)],
                               "sub_category string, row_id long, value double")
    long = df.select("sub_category", "row_id", F.lit("m").alias("metric"), "value")
    for fn in (outliers.approx_percentile_bounds, outliers.percentile_bounds):
        got = {r["sub_category"]: (r["p01"], r["p99"]) for r in fn(long, ["sub_category"]).collect()}
        assert got == {"g": (None, None), "h": (None, None)}


def test_lookup_size_is_measured_in_rows_and_bytes(spark):
    from ledgerline.operators.joins import measure

    df = spark.createDataFrame([("abc", 1), ("é", None), (None, 3)], "s string, n long")
    assert measure(df) == (3, 3 + 8 + 2 + 8 + 0 + 8)


def test_postal_patch_changes_only_the_named_combination(spark):
    from ledgerline.plans import clean_reports

    # Made-up lines: one matches the patched postal code and city, the others differ slightly.
    rows = [(1, "92024", "San Diego"), (2, "92024", "San Diego "), (3, "92025", "San Diego"), (4, "92024", "Encinitas")]
    df = spark.createDataFrame(rows, "row_id long, postal_code string, city string")
    got = dict(clean_reports.apply_postal_patch(df).select("row_id", "city").collect())
    assert got == {1: "Encinitas", 2: "San Diego ", 3: "San Diego", 4: "Encinitas"}


def test_product_specific_rewrites(spark):
    names = ["DAX Wood Document Frame. 5 x 7", "GBC Standard Plastic Binding Systems' Combs",
             "GBC Standard Plastic Binding Systems Combs"]
    df = _one_col(spark, names, "product_name")
    got = [r[0] for r in repair.rewrite_text(df, "product_name", retail.NAME_REWRITES).collect()]
    assert got == ["DAX Wood Document Frame 5 x 7", "GBC Standard Plastic Binding Systems Combs",
                   "GBC Standard Plastic Binding Systems Combs"]
    review = dict(tuple(r) for r in repair.classify_text(df, "product_name", retail.NAME_REVIEW_PATTERNS).collect())
    assert review == {"DAX Wood Document Frame. 5 x 7": "DAX", "GBC Standard Plastic Binding Systems' Combs": "GBC"}


def test_broadcast_limit_follows_the_session(spark):
    from ledgerline.operators.joins import broadcast_byte_limit

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20MB")
        assert broadcast_byte_limit(spark) == 20 << 20
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert broadcast_byte_limit(spark) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast_byte_limit(spark) > 0


def test_a_row_breaks_the_contract_when_it_has_a_failed_rule(spark):
    from ledgerline.operators.contract import Contract, breaks_row_rules, flag_violations

    contract = Contract(required=["code"], lengths={"code": 2}, non_negative=["amount"])
    df = spark.createDataFrame([("ab", 1), ("abc", 1), (None, 1), ("ab", -1), ("ab", None)], "code string, amount int")
    got = flag_violations(df.withColumn("broken", breaks_row_rules(contract)), contract).collect()
    assert [r.broken for r in got] == [bool(r.failed_rules) for r in got] == [False, True, True, True, False]
