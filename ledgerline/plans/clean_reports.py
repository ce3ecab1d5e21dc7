"""Jobs over the clean order table: place and date checks, business rules,
product identity, percentile outliers and name tokens.

Each public function takes ``(spark, data_dir)`` and reads the clean stage
table ``orders_clean_snapshot`` (plus lookup tables where stated).  The
``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import checks, identity, outliers, profile, relations, repair, tokens
from ledgerline.operators.audit import AuditRule
from ledgerline.operators.similar import similar_texts
from ledgerline.plans import retail
from ledgerline.plans.common import log_rules
from ledgerline.plans.landing_reports import PLACE_PAIRS_SQL, place_lookup
from ledgerline.sources.snapshot import snapshot_table
from ledgerline.sources.tables import materialize, new_run_dir, read_table

CLEAN = "orders_clean_snapshot"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.clean_snapshot(spark, data_dir)


# -- repairs on the clean table ---------------------------------------------

def postal_patch_rule() -> AuditRule:
    p = retail.POSTAL_PATCH
    hit = (F.col("postal_code") == p["postal_code"]) & (F.col("city") == p["city"])
    return AuditRule(16, "postal_city", "postal_code", hit, "postal code has several cities",
                     "patch city", "VALID")


def apply_postal_patch(df: DataFrame) -> DataFrame:
    rule = postal_patch_rule()
    return repair.conditional_patch(df, rule.predicate, {"city": F.lit(retail.POSTAL_PATCH["new_city"])})


def conditional_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """City fix for one postal code and city combination, with its audit records."""
    df = _clean(spark, data_dir)
    log_rules(spark, df, [postal_patch_rule()], retail.CLEAN_TABLE)
    return apply_postal_patch(df).select("row_id", "postal_code", "city")


CONDITIONAL_PATCH_SQL = f"""SELECT row_id, postal_code,
  CASE WHEN postal_code = '92024' AND city = 'San Diego' THEN 'Encinitas' ELSE city END AS city FROM {CLEAN}"""


def name_rewrite_rules() -> list[AuditRule]:
    """Audit rules for name spelling fixes (step 14) and variant merges (step 15)."""
    n = F.col("product_name")
    spelling = None
    for p in retail.SPELLING_AUDIT_PATTERNS:
        e = F.lower(n).contains(p.lower())
        spelling = e if spelling is None else spelling | e
    variant = None
    for p in retail.VARIANT_AUDIT_PATTERNS:
        e = F.lower(n).contains(p.lower())
        variant = e if variant is None else variant | e
    return [
        AuditRule(14, "name_spelling", "product_name", spelling, "spelling variant", "rewrite name"),
        AuditRule(15, "name_variant", "product_name", variant, "same product name", "merge name variants"),
    ]


def rewrite_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    log_rules(spark, df, name_rewrite_rules(), retail.CLEAN_TABLE)
    out = repair.rewrite_text(df, "product_name", retail.NAME_REWRITES)
    return out.select("row_id", "product_name")


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.classify_text(_clean(spark, data_dir), "product_name", retail.NAME_REVIEW_PATTERNS)


def name_core(name: Column) -> Column:
    """A name without case, spaces and punctuation (of ASCII only)."""
    return F.translate(F.regexp_replace(name, r"[\x00-\x7F&&[^0-9A-Za-z]]", ""), string.ascii_uppercase, string.ascii_lowercase)


def similar_names(lines: DataFrame, edits: int = 3) -> DataFrame:
    """Pairs of product names that are probably spellings of one product, with the order lines of each.

    Their cores differ by at most ``edits`` characters and their digits are the same, since another number
    is another model.
    """
    spark = lines.sparkSession
    names = lines.where("product_name is not null").groupBy("product_name").agg(F.count(F.lit(1)).alias("rows"))
    names = materialize(names.withColumn("core", name_core(F.col("product_name"))), spark, "names")
    cores = similar_texts(names, "core", edits, F.regexp_replace("core", "[^0-9]", ""))
    same = names.select(F.col("core").alias("a"), F.col("core").alias("b"), F.lit(0).alias("distance")).distinct()
    side = lambda core, suffix: names.select(
        F.col("core").alias(core), F.col("product_name").alias(f"name_{suffix}"), F.col("rows").alias(f"rows_{suffix}")
    )
    pairs = cores.unionByName(same).join(side("a", "a"), "a").join(side("b", "b"), "b")
    # Two names of one core meet twice, once in each order; those of different cores once, in either order.
    in_order = F.col("name_a") < F.col("name_b")
    swapped = lambda one, other: F.when(in_order, F.col(one)).otherwise(F.col(other))
    return pairs.where(in_order | (F.col("a") != F.col("b"))).select(
        F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance",
        swapped("rows_a", "rows_b").alias("rows_a"), swapped("rows_b", "rows_a").alias("rows_b"),
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names to check for being one product, instead of reading all names by eye."""
    return similar_names(_clean(spark, data_dir))


# -- dates -------------------------------------------------------------------

def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.year_coverage(_clean(spark, data_dir), "order_date", "ship_date", ("order_year", "ship_year"))


YEAR_COVERAGE_SQL = f"""SELECT a.y::INTEGER AS order_year, b.y::INTEGER AS ship_year FROM
  (SELECT DISTINCT year(order_date) AS y FROM {CLEAN} WHERE order_date IS NOT NULL) a
  FULL OUTER JOIN (SELECT DISTINCT year(ship_date) AS y FROM {CLEAN} WHERE ship_date IS NOT NULL) b ON a.y = b.y"""


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_date_order(_clean(spark, data_dir), "order_date", "ship_date",
                                   ["row_id", "order_date", "ship_date"])


CHECK_DATE_ORDER_SQL = f"""SELECT row_id, order_date, ship_date FROM {CLEAN}
WHERE ship_date < order_date OR order_date IS NULL OR ship_date IS NULL"""


def lead_time_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.lead_time_classes(_clean(spark, data_dir), "order_date", "ship_date", 7)


LEAD_TIME_CLASSES_SQL = f"""SELECT DISTINCT (ship_date - order_date)::INTEGER AS delay_days,
  CASE WHEN ship_date - order_date <= 7 THEN 'Normal' ELSE 'Delay' END AS delay_class FROM {CLEAN}"""


def year_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.year_gap_summary(_clean(spark, data_dir), "order_date", "ship_date")


_GAP = "(year(ship_date) - year(order_date))"
YEAR_GAP_SUMMARY_SQL = f"""WITH c AS (SELECT
  count(*) FILTER (WHERE {_GAP} = 0) AS g0, count(*) FILTER (WHERE {_GAP} = 1) AS g1,
  count(*) FILTER (WHERE {_GAP} >= 2) AS g2, count(*) AS n FROM {CLEAN})
SELECT 'same year' AS bucket, g0::BIGINT AS row_count, (((20000 * g0 + n) // (2 * n)) / 100.0)::DOUBLE AS pct, 'valid' AS verdict FROM c
UNION ALL SELECT 'next year', g1::BIGINT, (((20000 * g1 + n) // (2 * n)) / 100.0)::DOUBLE, 'valid with explanation' FROM c
UNION ALL SELECT 'later', g2::BIGINT, (((20000 * g2 + n) // (2 * n)) / 100.0)::DOUBLE, 'invalid' FROM c"""


# -- places ------------------------------------------------------------------

def domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    allowed = read_table(spark, data_dir, retail.ALLOWED_VALUES).filter(
        F.col("value_domain") == "state"
    ).select("allowed_value")
    return relations.domain_coverage(_clean(spark, data_dir).select("state"), allowed)


DOMAIN_COVERAGE_SQL = f"""WITH o AS (SELECT DISTINCT state AS v FROM {CLEAN} WHERE state IS NOT NULL),
a AS (SELECT DISTINCT allowed_value AS v FROM allowed_values WHERE value_domain = 'state')
SELECT coalesce(o.v, a.v) AS state_name, length(coalesce(o.v, a.v))::INTEGER AS state_length,
  CASE WHEN o.v IS NOT NULL AND a.v IS NOT NULL THEN 'available' WHEN a.v IS NOT NULL THEN 'not in data'
       ELSE 'not allowed' END AS status
FROM o FULL OUTER JOIN a ON o.v = a.v"""


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = place_lookup(spark, data_dir)
    return relations.unmatched_values(
        _clean(spark, data_dir), lookup, [("state", "state", "state"), ("city", "city", "city")]
    )


UNMATCHED_VALUES_SQL = f"""WITH lk AS {PLACE_PAIRS_SQL}
SELECT DISTINCT 'state' AS column_name, state AS value FROM {CLEAN}
  WHERE state NOT IN (SELECT state FROM lk WHERE state IS NOT NULL)
UNION ALL SELECT DISTINCT 'city', city FROM {CLEAN}
  WHERE city NOT IN (SELECT city FROM lk WHERE city IS NOT NULL)"""


def imputation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.imputation_coverage(_clean(spark, data_dir), "postal_code", "region", retail.UNKNOWN_REGION)


IMPUTATION_COVERAGE_SQL = f"""SELECT postal_code, count(*) FILTER (WHERE region IS DISTINCT FROM 'Unknown')::BIGINT AS known_rows,
  count(*) FILTER (WHERE region = 'Unknown')::BIGINT AS unknown_rows, count(*)::BIGINT AS total_rows
FROM {CLEAN} GROUP BY postal_code"""


def region_imputed_rule() -> AuditRule:
    return AuditRule(13, "region_imputed", "region", F.col("region") == retail.UNKNOWN_REGION,
                     "region unknown", "fill from same state and postal code")


def impute_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    log_rules(spark, df, [region_imputed_rule()], retail.CLEAN_TABLE)
    out = relations.impute_from_peers(
        df, "region", ["state", "postal_code"], retail.UNKNOWN_REGION, salt_source=F.xxhash64("row_id")
    )
    return out.select("row_id", "region")


IMPUTE_FROM_PEERS_SQL = f"""WITH d AS (SELECT state, postal_code, min(region) AS donor FROM {CLEAN}
  WHERE region IS DISTINCT FROM 'Unknown' GROUP BY state, postal_code)
SELECT c.row_id, CASE WHEN c.region = 'Unknown' THEN coalesce(d.donor, c.region) ELSE c.region END AS region
FROM {CLEAN} c LEFT JOIN d ON c.state = d.state AND c.postal_code = d.postal_code"""


def unconfirmed_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = place_lookup(spark, data_dir)
    return relations.unconfirmed_ambiguity(_clean(spark, data_dir), lookup, "city", "state")


UNCONFIRMED_AMBIGUITY_SQL = f"""WITH p AS (SELECT DISTINCT state, city FROM {CLEAN}),
amb AS (SELECT city FROM p WHERE state IS NOT NULL GROUP BY city HAVING count(DISTINCT state) > 1),
lk AS (SELECT DISTINCT state, city FROM {PLACE_PAIRS_SQL} WHERE state IS NOT NULL AND city IS NOT NULL)
SELECT p.state, p.city FROM p WHERE p.city IN (SELECT city FROM amb)
  AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.state = p.state AND lk.city = p.city)"""


def dependency_violation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.dependency_violation_keys(
        _clean(spark, data_dir), [("state_region", "state", "region"), ("city_state", "city", "state")]
    )


DEPENDENCY_VIOLATION_KEYS_SQL = f"""SELECT 'state_region' AS rule, state AS lhs_value, count(DISTINCT region)::BIGINT AS dependent_count,
  string_agg(DISTINCT region, ',' ORDER BY region) AS dependents FROM {CLEAN} GROUP BY state HAVING count(DISTINCT region) > 1
UNION ALL SELECT 'city_state', city, count(DISTINCT state)::BIGINT, string_agg(DISTINCT state, ',' ORDER BY state)
FROM {CLEAN} GROUP BY city HAVING count(DISTINCT state) > 1"""

DEPENDENCY_RULES = [
    ("order_customer", "order_id", "customer_id"),
    ("postal_city", "postal_code", "city"),
    ("name_id", "product_name", "product_id"),
    ("id_name", "product_id", "product_name"),
]


def dependency_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.dependency_violation_rows(_clean(spark, data_dir), DEPENDENCY_RULES, "row_id")


DEPENDENCY_VIOLATION_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule, row_id, {lhs} AS lhs_value, {rhs} AS rhs_value FROM {CLEAN}
  WHERE {lhs} IN (SELECT {lhs} FROM {CLEAN} GROUP BY {lhs} HAVING count(DISTINCT {rhs}) > 1)"""
    for name, lhs, rhs in DEPENDENCY_RULES
)


def check_embedded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_embedded_codes(
        _clean(spark, data_dir),
        "product_id",
        [("category_status", 1, 3, "category"), ("sub_category_status", 5, 2, "sub_category")],
        ["row_id", "product_id", "category", "sub_category"],
    )


CHECK_EMBEDDED_CODES_SQL = f"""SELECT * FROM (SELECT row_id, product_id, category, sub_category,
  CASE WHEN substr(product_id, 1, 3) = upper(substr(category, 1, 3)) THEN 'OK' ELSE 'MISMATCH' END AS category_status,
  CASE WHEN substr(product_id, 5, 2) = upper(substr(sub_category, 1, 2)) THEN 'OK' ELSE 'MISMATCH' END AS sub_category_status
FROM {CLEAN}) WHERE category_status = 'MISMATCH' OR sub_category_status = 'MISMATCH'"""


# -- business rules ----------------------------------------------------------

def classify_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    out = checks.classify_invalid(_clean(spark, data_dir), retail.business_rules(), retail.OK_LABEL)
    return out.select("row_id", "label")


def invalid_row_rule() -> AuditRule:
    rules = retail.business_rules()
    label = checks.first_rule_label(rules, retail.OK_LABEL)
    return AuditRule(19, "invalid_row", "sales, profit", label != retail.OK_LABEL, label, "delete row", "VALID")


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    log_rules(spark, df, [invalid_row_rule()], retail.CLEAN_TABLE)
    kept, removed = checks.drop_invalid(df, retail.business_rules(keep_discount_above_one=True))
    return kept.select("row_id", F.lit("kept").alias("status")).unionByName(
        removed.select("row_id", F.lit("removed").alias("status"))
    )


def invalid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.invalid_summary(_clean(spark, data_dir), retail.business_rules(), retail.OK_LABEL)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerline.operators.profile import group_stats as stats

    return stats(_clean(spark, data_dir), ["category", "sub_category"], {"sales": 2, "quantity": 0, "profit": 2})


def _avg_sql(c: str, places: int) -> str:
    scale = 10**places
    num = f"(sum({c}) * {scale})::HUGEINT"
    return (f"(sign({num}) * ((2 * abs({num}) + count(*)) // (2 * count(*))))"
            + (f"::DECIMAL(38,0) / {scale}" if places else ""))


GROUP_STATS_SQL = f"""SELECT category, sub_category,
  sum(sales)::DECIMAL(20,2) AS sales_sum, min(sales) AS sales_min, max(sales) AS sales_max,
  ({_avg_sql('sales', 2)})::DECIMAL(14,2) AS sales_avg,
  sum(quantity)::BIGINT AS quantity_sum, min(quantity) AS quantity_min, max(quantity) AS quantity_max,
  ({_avg_sql('quantity', 0)})::BIGINT AS quantity_avg,
  sum(profit)::DECIMAL(20,2) AS profit_sum, min(profit) AS profit_min, max(profit) AS profit_max,
  ({_avg_sql('profit', 2)})::DECIMAL(14,2) AS profit_avg
FROM {CLEAN} GROUP BY category, sub_category"""


# -- product identity --------------------------------------------------------

def identity_rules() -> list[AuditRule]:
    """Steps 17 and 18: rows of names with several ids, rows of ids with several names."""
    return [
        AuditRule(17, "name_many_ids", "product_name, product_id", F.col("__id_count") > 1,
                  "name has several ids", "assign canonical id", "VALID"),
        AuditRule(18, "id_many_names", "canonical_id, product_name",
                  F.col("product_id_std") != F.col("canonical_id"),
                  "id has several names", "suffix id per name", "VALID"),
    ]


def resolved_identity(df: DataFrame) -> DataFrame:
    """The name map (one row per name), stored once so both uses read it from files."""
    spark = df.sparkSession
    return materialize(identity.product_identity_map(df, "product_name", "product_id"), spark, "identity")


def with_identity(df: DataFrame, identity_map: DataFrame) -> DataFrame:
    return identity.attach_identity(
        df, identity_map.withColumnRenamed("id_count", "__id_count"), "product_name", "row_id",
        ["canonical_id", "product_id_std", "__id_count"],
    )


def canonical_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    rows = with_identity(df, resolved_identity(df))
    log_rules(spark, rows, identity_rules()[:1], retail.CLEAN_TABLE)
    return rows.select("row_id", "canonical_id")


IDENTITY_SQL = f"""canon AS (SELECT product_name, product_id AS canonical_id FROM (
    SELECT product_name, product_id,
           row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, product_id) AS rk
    FROM {CLEAN} GROUP BY product_name, product_id) WHERE rk = 1),
std AS (SELECT product_name, canonical_id,
    CASE WHEN count(*) OVER (PARTITION BY canonical_id) > 1
         THEN canonical_id || '_' || CAST(row_number() OVER (PARTITION BY canonical_id ORDER BY product_name) AS VARCHAR)
         ELSE canonical_id END AS product_id_std FROM canon)"""
CANONICAL_ID_SQL = f"""WITH {IDENTITY_SQL}
SELECT c.row_id, s.canonical_id FROM {CLEAN} c LEFT JOIN std s ON c.product_name = s.product_name"""


def disambiguate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    rows = with_identity(df, resolved_identity(df))
    log_rules(spark, rows, identity_rules()[1:], retail.CLEAN_TABLE)
    return rows.select("row_id", "product_id_std")


DISAMBIGUATE_ID_SQL = f"""WITH {IDENTITY_SQL}
SELECT c.row_id, s.product_id_std FROM {CLEAN} c LEFT JOIN std s ON c.product_name = s.product_name"""


def product_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.product_identity_map(_clean(spark, data_dir), "product_name", "product_id")


PRODUCT_IDENTITY_MAP_SQL = f"""WITH {IDENTITY_SQL},
cnt AS (SELECT product_name, count(DISTINCT product_id)::BIGINT AS id_count, count(*)::BIGINT AS row_count
        FROM {CLEAN} GROUP BY product_name)
SELECT s.product_name, s.canonical_id, s.product_id_std, cnt.id_count, cnt.row_count
FROM std s JOIN cnt ON s.product_name IS NOT DISTINCT FROM cnt.product_name"""


def cardinality_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.cardinality_parity([
        ("before", _clean(spark, data_dir), "product_id", "product_name"),
        ("after", retail.validated_snapshot(spark, data_dir), "product_id_std", "product_name"),
    ])


CARDINALITY_PARITY_SQL = f"""SELECT 'before' AS stage, count(DISTINCT product_id)::BIGINT AS distinct_ids,
  count(DISTINCT product_name)::BIGINT AS distinct_names, count(DISTINCT product_id) = count(DISTINCT product_name) AS equal FROM {CLEAN}
UNION ALL SELECT 'after', count(DISTINCT product_id_std)::BIGINT, count(DISTINCT product_name)::BIGINT,
  count(DISTINCT product_id_std) = count(DISTINCT product_name) FROM orders_validated_snapshot"""


def identity_conflicts(df: DataFrame) -> DataFrame:
    """Names with several ids and ids with several names, before and after each identity repair.

    One row per stage (original, canonical and standard id) and rule, with the number of such values and of
    the order lines that carry one.  NULL is neither a name nor an id.
    """
    pairs = df.groupBy("product_name", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    ids = identity.product_identity_map(df, "product_name", "product_id")
    stages = {"original": "product_id", "canonical": "canonical_id", "standard": "product_id_std"}
    sides = [
        F.struct(F.lit(stage).alias("stage"), F.lit(rule).alias("rule"), value.alias("value"), other.alias("other"), F.col("lines"))
        for stage, id_column in stages.items()
        for rule, value, other in (
            ("name_ids", F.col("product_name"), F.col(id_column)),
            ("id_names", F.col(id_column), F.col("product_name")),
        )
    ]
    values = (
        pairs.join(ids.select("product_name", "canonical_id", "product_id_std"), "product_name")
        .select(F.inline(F.array(*sides)))
        .where("value is not null")
        .groupBy("stage", "rule", "value")
        .agg((F.min("other") != F.max("other")).alias("several"), F.sum("lines").alias("lines"))
        .where("several")
    )
    named = {(stage, rule): (F.col("stage") == stage) & (F.col("rule") == rule) for stage in stages for rule in ("name_ids", "id_names")}
    totals = values.agg(
        *(F.count_if(own).alias(f"{s}_{r}_values") for (s, r), own in named.items()),
        *(F.coalesce(F.sum(F.when(own, F.col("lines"))), F.lit(0)).alias(f"{s}_{r}_rows") for (s, r), own in named.items()),
    )
    return totals.select(F.inline(F.array(*(
        F.struct(F.lit(s).alias("stage"), F.lit(r).alias("rule"), F.col(f"{s}_{r}_values").alias("violating_values"), F.col(f"{s}_{r}_rows").alias("violating_rows"))
        for s, r in named
    ))))


def identity_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each identity repair resolved the conflicts between product names and ids."""
    return identity_conflicts(_clean(spark, data_dir))


def date_postal_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct years, months, days and separators of the dates, and the digits of the postal codes."""
    of_date = [(1, 4), (5, 1), (6, 2), (8, 1), (9, 2)]
    text = _clean(spark, data_dir).select(*(F.col(c).cast("string").alias(c) for c in ("order_date", "ship_date", "postal_code")))
    return profile.segment_profile(
        text, {"order_date": of_date, "ship_date": of_date, "postal_code": [(place, 1) for place in range(1, 6)]}
    )


# -- percentile outliers -----------------------------------------------------

def population(df: DataFrame) -> DataFrame:
    """(sub_category, row_id, metric, value) for rows in the percentile population."""
    return outliers.population_long(
        df.filter(retail.percentile_population()), retail.PERCENTILE_GROUP, "row_id", retail.percentile_metrics()
    )


def bounds_of(df: DataFrame, band_limit: int = outliers.DEFAULT_BAND_LIMIT) -> DataFrame:
    spark = df.sparkSession
    return materialize(outliers.percentile_bounds(population(df), retail.PERCENTILE_GROUP, band_limit),
                       spark, "percentile-bounds")


def percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounds_of(_clean(spark, data_dir))


BOUNDS_SQL = f"""pop AS (SELECT row_id, sub_category, m.metric, m.value FROM (
    SELECT row_id, sub_category, [
      {{'metric': 'unit_price', 'value': sales::DOUBLE / quantity::DOUBLE}},
      {{'metric': 'sales', 'value': sales::DOUBLE}},
      {{'metric': 'profit', 'value': profit::DOUBLE}},
      {{'metric': 'margin', 'value': CASE WHEN sales <> 0 THEN profit::DOUBLE / sales::DOUBLE END}}] AS ms
    FROM {CLEAN} WHERE quantity > 0 AND sales >= 0), unnest(ms) AS u(m)),
ranked AS (SELECT *, count(*) OVER (PARTITION BY sub_category, metric) AS n,
    row_number() OVER (PARTITION BY sub_category, metric ORDER BY value ASC NULLS FIRST) AS r FROM pop),
bounds AS (SELECT sub_category, metric, max(n)::BIGINT AS n,
    max(CASE WHEN r = n // 100 THEN value END) AS p01, max(CASE WHEN r = (99 * n) // 100 THEN value END) AS p99
    FROM ranked GROUP BY sub_category, metric)"""
PERCENTILE_BOUNDS_SQL = f"WITH {BOUNDS_SQL} SELECT sub_category, metric, n, p01, p99 FROM bounds"


def approx_percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_percentile_bounds(population(_clean(spark, data_dir)), retail.PERCENTILE_GROUP)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    return outliers.flag_outliers(population(df), bounds_of(df), retail.PERCENTILE_GROUP, "row_id")


FLAG_SQL = """CASE WHEN value < p01 THEN 'LOW_OUTLIER ' || metric WHEN value > p99 THEN 'HIGH_OUTLIER ' || metric ELSE 'OK' END"""
FLAG_OUTLIERS_SQL = f"""WITH {BOUNDS_SQL}
SELECT pop.row_id, pop.metric, {FLAG_SQL} AS flag FROM pop JOIN bounds USING (sub_category, metric)"""


def outlier_rule() -> AuditRule:
    return AuditRule(20, "outlier", "unit_price, sales, profit, margin",
                     F.col("flag_percentiles") != "OK", F.col("flag_percentiles"), "flag only", "VALID")


def label_outliers(df: DataFrame, bounds: DataFrame) -> DataFrame:
    return outliers.outlier_label(
        df, bounds, retail.PERCENTILE_GROUP, retail.percentile_metrics(), retail.percentile_population(),
        salt_source=F.xxhash64("row_id"),
    )


def outlier_label(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _clean(spark, data_dir)
    labelled = materialize(label_outliers(df, bounds_of(df)).select("row_id", "flag_percentiles"), spark, "outlier-label")
    log_rules(spark, labelled, [outlier_rule()], retail.CLEAN_TABLE)
    return labelled


OUTLIER_LABEL_SQL = f"""WITH {BOUNDS_SQL},
f AS (SELECT pop.row_id, pop.metric, {FLAG_SQL} AS flag FROM pop JOIN bounds USING (sub_category, metric)),
w AS (SELECT row_id,
    max(CASE WHEN metric = 'unit_price' THEN flag END) AS f1, max(CASE WHEN metric = 'sales' THEN flag END) AS f2,
    max(CASE WHEN metric = 'profit' THEN flag END) AS f3, max(CASE WHEN metric = 'margin' THEN flag END) AS f4
    FROM f GROUP BY row_id)
SELECT c.row_id, CASE WHEN coalesce(f1, 'OK') = 'OK' AND coalesce(f2, 'OK') = 'OK' AND coalesce(f3, 'OK') = 'OK'
    AND coalesce(f4, 'OK') = 'OK' THEN 'OK' ELSE
    concat_ws(',', CASE WHEN f1 = 'OK' THEN '-' ELSE f1 END, CASE WHEN f2 = 'OK' THEN '-' ELSE f2 END,
              CASE WHEN f3 = 'OK' THEN '-' ELSE f3 END, CASE WHEN f4 = 'OK' THEN '-' ELSE f4 END) END AS flag_percentiles
FROM {CLEAN} c LEFT JOIN w ON c.row_id = w.row_id"""


# -- name tokens -------------------------------------------------------------

def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.tokenize_words(_clean(spark, data_dir), "row_id", "product_name", retail.WORDS_PER_NAME)


_WORDS_SQL = "string_split_regex(trim(product_name, ' '), ' +')[1:15]"
TOKENIZE_WORDS_SQL = f"""SELECT row_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT row_id, {_WORDS_SQL} AS w FROM {CLEAN} WHERE product_name IS NOT NULL)"""


def word_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.word_columns(
        _clean(spark, data_dir), "product_name", ["row_id", "category", "sub_category", "product_name"],
        retail.WORDS_PER_NAME,
    )


WORD_COLUMNS_SQL = "SELECT row_id, category, sub_category, product_name, " + ", ".join(
    f"w[{i}] AS word_{i}" for i in range(1, 16)
) + f" FROM (SELECT *, {_WORDS_SQL} AS w FROM {CLEAN})"


def word_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.word_catalog(_clean(spark, data_dir), "product_name", "product_id", retail.WORDS_PER_NAME)


WORD_CATALOG_SQL = "SELECT " + ", ".join(f"coalesce(w[{i}], '') AS word_{i}" for i in range(1, 16)) + (
    f", min(product_id) AS product_id FROM (SELECT *, {_WORDS_SQL} AS w FROM {CLEAN}) GROUP BY ALL"
)


# -- snapshots ---------------------------------------------------------------

def snapshot_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze the clean table under a new name and return the stored copy."""
    return snapshot_table(_clean(spark, data_dir), new_run_dir(spark, "clean_orders_snapshot"))


SNAPSHOT_STAGE_SQL = f"SELECT * FROM {CLEAN}"
