"""Jobs over the landing extracts: typing, profiling, repairs and raw-stage checks.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
the tables as ``<name>.parquet``, and returns a DataFrame.  The ``*_SQL``
constants state the same results in SQL over the tables registered under
their names; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import digits_padded, strict_date
from ledgerline.functions.text import halve_space_runs
from ledgerline.operators import checks, dedup, gaps, profile, relations, repair
from ledgerline.operators.audit import audit_capture as capture_records
from ledgerline.operators.audit import AuditRule, to_log_records
from ledgerline.operators.contract import contract_violations
from ledgerline.plans import retail
from ledgerline.plans.common import log_rules
from ledgerline.sources.audit_store import append_audit
from ledgerline.sources.snapshot import snapshot_table
from ledgerline.sources.tables import materialize, new_run_dir, read_table

_COLS = ", ".join(retail.ORDER_COLUMNS)
LANDING_SQL = (
    f"(SELECT {_COLS} FROM order_extract_q1 UNION ALL SELECT {_COLS} FROM order_extract_q2)"
)
_PLAIN_DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _money_sql(c: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match(trim({c}, ' '), {_PLAIN_DECIMAL_SQL}) "
        f"THEN round(CAST(trim({c}, ' ') AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END, 0)::DECIMAL(10,2)"
    )


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


def _integer_code_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN {_pad_sql(c)} "
            f"WHEN regexp_full_match({c}, '[+-][0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL "
            f"THEN printf('%05d', CAST({c} AS BIGINT)) ELSE '00000' END")


def _pad_sql(c: str) -> str:
    n = f"COALESCE(NULLIF(ltrim(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN {c} ELSE '0' END, '0'), ''), '0')"
    return f"lpad({n}, CAST(greatest(5, length({n})) AS INTEGER), '0')"


def typed_sql(source: str) -> str:
    """The typing of :func:`ledgerline.plans.retail.conform` in SQL, over ``source``."""
    return f"""(SELECT CAST(row_id AS BIGINT) AS row_id, order_id, {_date_sql('order_date')} AS order_date,
  {_date_sql('ship_date')} AS ship_date, ship_mode, customer_id, country, state, city,
  {_integer_code_sql('postal_code')} AS postal_code, region, product_id, category, sub_category, product_name,
  {_money_sql('sales')} AS sales,
  COALESCE(CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END, 0)::INTEGER AS quantity,
  discount, {_money_sql('profit')} AS profit
FROM {source})"""


TYPED_SQL = typed_sql(LANDING_SQL)


# -- ingest and lookup -------------------------------------------------------

def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts bound by name, stacked, typed, and frozen as the raw snapshot."""
    raw = retail.raw_orders(spark, data_dir)
    return snapshot_table(raw, new_run_dir(spark, "raw_orders"))


INGEST_EXTRACTS_SQL = f"SELECT * FROM {TYPED_SQL}"


def split_places(raw: DataFrame) -> DataFrame:
    """The packed ``State;City`` entries of the place list, split at the first ';'."""
    return repair.split_packed_column(raw, "state_city", ";", ("state", "city"))


def place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (state, city) pairs of the place list."""
    return split_places(read_table(spark, data_dir, retail.PLACE_LIST)).distinct()


def repeated_place_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-list pairs that occur on more than one source value, with their count."""
    pairs = split_places(read_table(spark, data_dir, retail.PLACE_LIST))
    return pairs.groupBy("state", "city").agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


REPEATED_PLACE_PAIRS_SQL = """SELECT state, city, count(*)::BIGINT AS occurrences FROM (SELECT
  CASE WHEN instr(state_city, ';') > 0 THEN substr(state_city, 1, instr(state_city, ';') - 1) ELSE '' END AS state,
  CASE WHEN instr(state_city, ';') > 0 THEN substr(state_city, instr(state_city, ';') + 1) ELSE state_city END AS city
FROM state_city_raw) GROUP BY state, city HAVING count(*) > 1"""


def load_state_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place lookup; the pairs that occur on several source values are stored as a report beside it."""
    root = new_run_dir(spark, "place-lookup")
    snapshot_table(repeated_place_pairs(spark, data_dir), f"{root}/repeated_pairs")
    return snapshot_table(place_lookup(spark, data_dir), f"{root}/places")


PLACE_PAIRS_SQL = """(SELECT DISTINCT
  CASE WHEN instr(state_city, ';') > 0 THEN substr(state_city, 1, instr(state_city, ';') - 1) ELSE '' END AS state,
  CASE WHEN instr(state_city, ';') > 0 THEN substr(state_city, instr(state_city, ';') + 1) ELSE state_city END AS city
FROM state_city_raw)"""
LOAD_STATE_CITY_LOOKUP_SQL = f"SELECT * FROM {PLACE_PAIRS_SQL}"


# -- profiles ----------------------------------------------------------------

def profile_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_issues(retail.landing(spark, data_dir), retail.ORDER_COLUMNS)


PROFILE_ISSUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '')::BIGINT AS blank_count, "
    f"count(*) FILTER (WHERE contains(trim({c}, ' '), '  '))::BIGINT AS double_space_count, "
    f"count(*) FILTER (WHERE contains({c}, '--'))::BIGINT AS dash_count FROM {LANDING_SQL}"
    for c in retail.ORDER_COLUMNS
)


def profile_repairs(landing: DataFrame) -> DataFrame:
    """The issue profile of the landing text beside that of the typed, marked and trimmed lines."""
    marked = repair.mark_missing(
        retail.conform(landing),
        {
            "discount": (F.col("discount") == "", retail.BLANK_MARK),
            "region": ((F.col("region") == "") | F.col("region").contains("--"), retail.UNKNOWN_REGION),
        },
    )
    repaired = repair.trim_all(marked.withColumn("product_name", halve_space_runs("product_name")))

    def counts(df: DataFrame, when: str) -> DataFrame:
        found = profile.profile_issues(df, retail.ORDER_COLUMNS)
        return found.select("column_name", *(F.col(f"{issue}_count").alias(f"{issue}_{when}") for issue in issues))

    issues = ("null", "blank", "double_space", "dash")
    both = counts(landing, "before").join(counts(repaired, "after"), "column_name")
    return both.select("column_name", *(f"{issue}_{when}" for issue in issues for when in ("before", "after")))


def reprofile_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the first repairs solved in each order column and what remains."""
    return profile_repairs(retail.landing(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(retail.landing(spark, data_dir), ["category", "sub_category"])


DISTINCT_VALUES_SQL = f"SELECT DISTINCT category, sub_category FROM {LANDING_SQL}"


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_profile(retail.landing(spark, data_dir), retail.TEMPLATE_LENGTHS)


LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, length({c})::INTEGER AS length, {t}::INTEGER AS template_length, "
    f"count(*)::BIGINT AS row_count FROM {LANDING_SQL} GROUP BY length({c})"
    for c, t in retail.TEMPLATE_LENGTHS.items()
)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.segment_profile(retail.landing(spark, data_dir), retail.SEGMENTS)


SEGMENT_PROFILE_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {s}::INTEGER AS segment_start, {n}::INTEGER AS segment_length, "
    f"substr({c}, {s}, {n}) AS segment_value FROM {LANDING_SQL}"
    for c, parts in retail.SEGMENTS.items()
    for s, n in parts
)


def symbol_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.symbol_profile(retail.landing(spark, data_dir), ["sales", "profit"])


SYMBOL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS total_rows, "
    f"count(*) FILTER (WHERE contains({c}, '-'))::BIGINT AS minus_count, "
    f"count(*) FILTER (WHERE contains({c}, '$'))::BIGINT AS dollar_count, "
    f"count(*) FILTER (WHERE contains({c}, ','))::BIGINT AS comma_count, "
    f"count(*) FILTER (WHERE contains({c}, '.'))::BIGINT AS point_count, "
    f"count(*) FILTER (WHERE NOT contains({c}, '.'))::BIGINT AS no_point_count, "
    f"(count(*) FILTER (WHERE contains({c}, '.')) + count(*) FILTER (WHERE NOT contains({c}, '.')))::BIGINT "
    f"AS point_plus_no_point FROM {LANDING_SQL}"
    for c in ("sales", "profit")
)


def whitespace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.whitespace_profile(retail.landing(spark, data_dir), "city")


WHITESPACE_PROFILE_SQL = f"""SELECT city, length(city)::INTEGER AS stored_length,
  length(regexp_replace(trim(city, ' '), ' {{2,}}', ' ', 'g'))::INTEGER AS normalized_length,
  CASE WHEN length(city) = length(regexp_replace(trim(city, ' '), ' {{2,}}', ' ', 'g')) THEN 'OK' ELSE 'EXTRA SPACES' END AS status,
  count(*)::BIGINT AS row_count
FROM {LANDING_SQL} GROUP BY city"""


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_share(retail.landing(spark, data_dir), F.col("discount") == "", 5)


MISSING_SHARE_SQL = f"""SELECT missing_rows, total_rows,
  (((20000 * missing_rows + total_rows) // (2 * total_rows)) / 100.0)::DOUBLE AS missing_pct,
  (((20000 * missing_rows + total_rows) // (2 * total_rows)) / 100.0) >= 5 AS must_keep
FROM (SELECT count(*) FILTER (WHERE discount = '')::BIGINT AS missing_rows, count(*)::BIGINT AS total_rows
      FROM {LANDING_SQL})"""


# -- numbers as text ---------------------------------------------------------

def check_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_numeric(retail.landing(spark, data_dir), ["sales", "profit"])


CHECK_NUMERIC_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value, "
    f"CASE WHEN regexp_full_match(trim({c}, ' '), {_PLAIN_DECIMAL_SQL}) THEN 'Real' ELSE 'Not Real' END AS label "
    f"FROM {LANDING_SQL}"
    for c in ("sales", "profit")
)


def numeric_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.numeric_subsets(retail.raw_orders(spark, data_dir), "sales", "profit")


NUMERIC_SUBSETS_SQL = f"""SELECT DISTINCT 'whole_sales' AS kind, sales AS amount FROM {TYPED_SQL} WHERE sales = floor(sales)
UNION ALL SELECT 'negative_profit' AS kind, profit AS amount FROM {TYPED_SQL} WHERE profit < 0"""


# -- duplicates and ids ------------------------------------------------------

def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_count(retail.landing(spark, data_dir), retail.TUPLE_COLUMNS)


_TUPLE = ", ".join(retail.TUPLE_COLUMNS)
DUPLICATE_COUNT_SQL = f"""SELECT sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS unique_rows,
  (sum(n) - count(*))::BIGINT AS surplus_rows
FROM (SELECT count(*) AS n FROM {LANDING_SQL} GROUP BY {_TUPLE})"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    df = retail.landing(spark, data_dir).withColumn("row_id", F.col("row_id").try_cast("bigint"))
    return dedup.duplicate_groups(df, retail.TUPLE_COLUMNS, "row_id")


DUPLICATE_GROUPS_SQL = f"""SELECT min(CAST(row_id AS BIGINT)) AS rep_row_id, count(*)::BIGINT AS group_size,
  string_agg(CAST(CAST(row_id AS BIGINT) AS VARCHAR), ',' ORDER BY CAST(row_id AS BIGINT)) AS member_ids
FROM {LANDING_SQL} GROUP BY {_TUPLE} HAVING count(*) > 1"""


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept or removed per landing line; the kept and removed lines are stored
    separately in the work folder and every removed line is audited."""
    df = retail.landing(spark, data_dir).withColumn("row_id", F.col("row_id").try_cast("bigint"))
    flags = dedup.duplicate_flags(df, retail.TUPLE_COLUMNS, "row_id")
    kept, removed = dedup.split_flags(flags, df.columns)
    rule = AuditRule(6, "duplicate_row", "ALL", F.lit(True), "duplicate row", "delete surplus copy")
    log_rules(spark, removed, [rule], retail.CLEAN_TABLE, total_rows=F.lit(df.count()))
    return kept.select("row_id", F.lit("kept").alias("status")).unionByName(
        removed.select("row_id", F.lit("removed").alias("status"))
    )


DROP_DUPLICATES_SQL = f"""SELECT row_id, CASE WHEN rn = 1 THEN 'kept' ELSE 'removed' END AS status FROM (
  SELECT CAST(row_id AS BIGINT) AS row_id,
         row_number() OVER (PARTITION BY {_TUPLE} ORDER BY CAST(row_id AS BIGINT)) AS rn
  FROM {LANDING_SQL})"""


def _landing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.distinct_ids(retail.landing(spark, data_dir), "row_id")


def id_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.id_gap_summary(_landing_ids(spark, data_dir))


_IDS_SQL = f"(SELECT DISTINCT CAST(row_id AS BIGINT) AS id FROM {LANDING_SQL} WHERE row_id IS NOT NULL)"
ID_GAP_SUMMARY_SQL = f"""WITH ids AS (SELECT id FROM {_IDS_SQL} WHERE id >= 1),
m AS (SELECT max(id) AS m FROM ids),
d AS (SELECT CAST(range AS INTEGER) AS digit_count FROM range(1, 20)),
per AS (
  SELECT d.digit_count,
         greatest(least(CAST(10 AS HUGEINT) ** d.digit_count - 1, m.m) - CAST(10 AS HUGEINT) ** (d.digit_count - 1) + 1, 0)::BIGINT AS expected_ids,
         (SELECT count(*) FROM ids WHERE length(CAST(id AS VARCHAR)) = d.digit_count)::BIGINT AS present_ids
  FROM d, m WHERE d.digit_count <= length(CAST(m.m AS VARCHAR)))
SELECT digit_count, expected_ids, present_ids, (expected_ids - present_ids)::BIGINT AS missing_ids FROM per
UNION ALL
SELECT NULL::INTEGER, sum(expected_ids)::BIGINT, sum(present_ids)::BIGINT, sum(expected_ids - present_ids)::BIGINT FROM per"""


def id_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of missing row ids; the distinct ids are stored, since each level of the search reads them."""
    return gaps.id_gap_ranges(materialize(_landing_ids(spark, data_dir), spark, "ids"))


ID_GAP_RANGES_SQL = f"""WITH ids AS (SELECT id FROM {_IDS_SQL} WHERE id >= 1),
seq AS (SELECT id, lag(id, 1, 0) OVER (ORDER BY id) AS prev FROM ids)
SELECT (prev + 1)::BIGINT AS gap_start, (id - 1)::BIGINT AS gap_end, (id - prev - 1)::BIGINT AS gap_size
FROM seq WHERE id - prev > 1"""


def explain_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = read_table(spark, data_dir, retail.AUDIT_LOG)
    return gaps.explain_id_gaps(_landing_ids(spark, data_dir), audit)


EXPLAIN_ID_GAPS_SQL = f"""WITH ids AS {_IDS_SQL}, m AS (SELECT max(id) AS m FROM ids),
latest AS (
  SELECT row_id, arg_max(struct_pack(attribute := attribute, reason := reason, solution := solution),
                         struct_pack(t := logged_at, l := log_id)) AS r
  FROM audit_log_landing WHERE row_id IS NOT NULL GROUP BY row_id)
SELECT row_id, r.attribute AS attribute, r.reason AS reason, r.solution AS solution
FROM latest, m WHERE row_id >= 1 AND row_id <= m.m AND row_id NOT IN (SELECT id FROM ids)"""


# -- value repairs on landing text ------------------------------------------

def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = retail.landing(spark, data_dir)
    return df.select(
        F.col("row_id").try_cast("bigint").alias("row_id"),
        strict_date("order_date").alias("order_date"),
        strict_date("ship_date").alias("ship_date"),
    )


PARSE_DATES_SQL = f"SELECT CAST(row_id AS BIGINT) AS row_id, {_date_sql('order_date')} AS order_date, {_date_sql('ship_date')} AS ship_date FROM {LANDING_SQL}"


def pad_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = retail.landing(spark, data_dir)
    return df.select(
        F.col("row_id").try_cast("bigint").alias("row_id"),
        digits_padded("postal_code", 5).alias("postal_code"),
    )


PAD_CODES_SQL = f"SELECT CAST(row_id AS BIGINT) AS row_id, {_pad_sql('postal_code')} AS postal_code FROM {LANDING_SQL}"


def mark_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing discounts and regions replaced by markers; the marked rows are audited."""
    df = retail.landing(spark, data_dir)
    log_rules(spark, df.withColumn("row_id", F.col("row_id").try_cast("bigint")),
              retail.raw_stage_rules()[:3], retail.RAW_TABLE)
    marked = repair.mark_missing(
        df,
        {
            "discount": (F.col("discount") == "", retail.BLANK_MARK),
            "region": ((F.col("region") == "") | F.col("region").contains("--"), retail.UNKNOWN_REGION),
        },
    )
    return marked.select(F.col("row_id").try_cast("bigint").alias("row_id"), "discount", "region")


MARK_MISSING_SQL = f"""SELECT CAST(row_id AS BIGINT) AS row_id,
  CASE WHEN discount = '' THEN 'BLANK' ELSE discount END AS discount,
  CASE WHEN region = '' OR contains(region, '--') THEN 'Unknown' ELSE region END AS region
FROM {LANDING_SQL}"""


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    df = retail.landing(spark, data_dir)
    out = repair.collapse_spaces(df, ["product_name"], passes=2, trim_between=True)
    return out.select(F.col("row_id").try_cast("bigint").alias("row_id"), "product_name")


COLLAPSE_SPACES_SQL = f"""SELECT CAST(row_id AS BIGINT) AS row_id,
  replace(trim(replace(product_name, '  ', ' '), ' '), '  ', ' ') AS product_name FROM {LANDING_SQL}"""


def trim_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.trim_all(retail.landing(spark, data_dir))


TRIM_ALL_SQL = "SELECT " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in retail.ORDER_COLUMNS
) + f" FROM {LANDING_SQL}"


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category synonyms mapped to proper names; every recoded row is audited."""
    landing = retail.landing(spark, data_dir)
    log_rules(spark, landing.withColumn("row_id", F.col("row_id").try_cast("bigint")),
              retail.category_rules(), retail.CLEAN_TABLE)
    df = repair.recode_values(landing, "category", retail.CATEGORY_SYNONYMS)
    return df.select(F.col("row_id").try_cast("bigint").alias("row_id"), "category")


RECODE_CATEGORY_SQL = "CASE category " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in retail.CATEGORY_SYNONYMS.items()
) + " ELSE category END"
RECODE_VALUES_SQL = f"SELECT CAST(row_id AS BIGINT) AS row_id, {RECODE_CATEGORY_SQL} AS category FROM {LANDING_SQL}"


def impute_with_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = retail.landing(spark, data_dir)
    out = repair.impute_with_flag(
        df,
        "discount",
        missing=F.col("discount") == "",
        fill=F.lit(0).cast("decimal(4,2)"),
        parsed=retail.discount_value(F.col("discount")),
        flag_col="discount_flag",
    )
    return out.select(F.col("row_id").try_cast("bigint").alias("row_id"), "discount", "discount_flag")


DISCOUNT_VALUE_SQL = f"""CASE WHEN regexp_full_match(trim(discount, ' '), {_PLAIN_DECIMAL_SQL})
  THEN TRY_CAST(round(CAST(trim(discount, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(4,2)) END"""
IMPUTE_WITH_FLAG_SQL = f"""SELECT CAST(row_id AS BIGINT) AS row_id,
  CASE WHEN discount = '' THEN 0::DECIMAL(4,2) ELSE {DISCOUNT_VALUE_SQL} END AS discount,
  CASE WHEN discount = '' THEN 'NO' ELSE 'YES' END AS discount_flag
FROM {LANDING_SQL}"""


# -- raw-stage checks --------------------------------------------------------

def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every typed raw line breaking the clean contract, with its rules."""
    return contract_violations(retail.raw_orders(spark, data_dir), retail.clean_contract(), "row_id")


REQUIRED_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in retail.ORDER_COLUMNS if c not in ("order_date", "ship_date"))
ENFORCE_CONTRACT_SQL = f"""WITH t AS {TYPED_SQL},
rep AS (SELECT row_id FROM t GROUP BY row_id HAVING count(*) > 1),
r AS (SELECT t.row_id, list_sort(list_filter([
    CASE WHEN length(customer_id) <> 8 THEN 'customer_id_length' END,
    CASE WHEN length(order_id) <> 14 THEN 'order_id_length' END,
    CASE WHEN length(product_id) <> 15 THEN 'product_id_length' END,
    CASE WHEN quantity < 0 THEN 'quantity_negative' END,
    CASE WHEN {REQUIRED_NULL_SQL} THEN 'required_missing' END,
    CASE WHEN t.row_id IN (SELECT row_id FROM rep) THEN 'row_id_unique' END,
    CASE WHEN sales < 0 THEN 'sales_negative' END], lambda x: x IS NOT NULL)) AS failed_rules FROM t)
SELECT row_id, failed_rules FROM r WHERE len(failed_rules) > 0"""


def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_calendar(retail.landing(spark, data_dir), ["order_date", "ship_date"])


CHECK_CALENDAR_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name, CAST(substr({c}, 7, 4) AS INTEGER) AS year,
  CAST(substr({c}, 1, 2) AS INTEGER) AS month, max(CAST(substr({c}, 4, 2) AS INTEGER)) AS max_day,
  CAST(CASE WHEN CAST(substr({c}, 1, 2) AS INTEGER) IN (1,3,5,7,8,10,12) THEN 31
       WHEN CAST(substr({c}, 1, 2) AS INTEGER) IN (4,6,9,11) THEN 30
       WHEN (CAST(substr({c}, 7, 4) AS INTEGER) % 4 = 0 AND CAST(substr({c}, 7, 4) AS INTEGER) % 100 <> 0)
            OR CAST(substr({c}, 7, 4) AS INTEGER) % 400 = 0 THEN 29 ELSE 28 END AS INTEGER) AS month_days
  FROM {LANDING_SQL}
  WHERE regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND CAST(substr({c}, 1, 2) AS INTEGER) BETWEEN 1 AND 12
  GROUP BY 1, 2, 3, 5) WHERE max_day > month_days"""
    for c in ("order_date", "ship_date")
)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    allowed = read_table(spark, data_dir, retail.ALLOWED_VALUES)
    return relations.check_domain(retail.landing(spark, data_dir), retail.DOMAIN_COLUMNS, allowed)


CHECK_DOMAIN_SQL = f"""WITH obs AS (
  {" UNION ALL ".join(f"SELECT '{d}' AS value_domain, {c} AS value, count(*) AS row_count FROM {LANDING_SQL} GROUP BY {c}" for d, c in retail.DOMAIN_COLUMNS.items())}),
tot AS (SELECT count(*) AS total_rows FROM {LANDING_SQL})
SELECT o.value_domain, o.value, length(o.value)::INTEGER AS value_length,
  EXISTS (SELECT 1 FROM allowed_values a WHERE a.value_domain = o.value_domain AND a.allowed_value = o.value) AS in_list,
  (SELECT max(length(a.allowed_value)) FROM allowed_values a WHERE a.value_domain = o.value_domain AND a.allowed_value = trim(o.value, ' '))::INTEGER AS expected_length,
  o.row_count::BIGINT AS row_count, tot.total_rows::BIGINT AS total_rows
FROM obs o, tot"""


def unmatched_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = place_lookup(spark, data_dir).select("city")
    return relations.unmatched_whitespace(retail.landing(spark, data_dir), "city", lookup)


UNMATCHED_WHITESPACE_SQL = f"""WITH lk AS (SELECT DISTINCT city FROM {PLACE_PAIRS_SQL} WHERE city IS NOT NULL),
c AS (SELECT DISTINCT city FROM {LANDING_SQL} WHERE city NOT IN (SELECT city FROM lk)),
n AS (SELECT city, length(city)::INTEGER AS stored_length,
             regexp_replace(trim(city, ' '), ' {{2,}}', ' ', 'g') AS normalized FROM c)
SELECT city, stored_length, length(normalized)::INTEGER AS normalized_length,
       normalized IN (SELECT city FROM lk) AS matched_after
FROM n WHERE stored_length <> length(normalized)"""


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    df = repair.recode_values(retail.landing(spark, data_dir), "category", retail.CATEGORY_SYNONYMS)
    return checks.check_hierarchy(df, "sub_category", "category")


CHECK_HIERARCHY_SQL = f"""SELECT sub_category, count(DISTINCT {RECODE_CATEGORY_SQL})::BIGINT AS parent_count,
  count(DISTINCT {RECODE_CATEGORY_SQL}) = 1 AS single_parent, sub_category <> trim(sub_category, ' ') AS padded
FROM {LANDING_SQL} GROUP BY sub_category"""


def label_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.label_overlap_counts(
        spark, retail.landing(spark, data_dir), "category", "Tech", "technologies",
        ["product_id", "sub_category", "product_name"],
    )


LABEL_OVERLAP_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute,
  (SELECT count(DISTINCT {a}) FROM {LANDING_SQL} WHERE category IN ('Tech', 'technologies'))::BIGINT AS total_values,
  (SELECT count(*) FROM (SELECT {a} FROM {LANDING_SQL} WHERE category = 'Tech' AND {a} IS NOT NULL
                         INTERSECT SELECT {a} FROM {LANDING_SQL} WHERE category = 'technologies'))::BIGINT AS shared_values"""
    for a in ("product_id", "sub_category", "product_name")
)


def label_overlap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.label_overlap_rows(
        retail.landing(spark, data_dir), "category", "Tech", "technologies",
        ["product_id", "sub_category", "product_name"],
    )


LABEL_OVERLAP_ROWS_SQL = f"""SELECT product_id, sub_category, product_name FROM {LANDING_SQL} WHERE category = 'Tech'
INTERSECT SELECT product_id, sub_category, product_name FROM {LANDING_SQL} WHERE category = 'technologies'"""


# -- audit of the raw stage --------------------------------------------------

def audit_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit record per (landing line, raw-stage rule it matches).

    The records are also appended to an audit log in the work folder.
    """
    df = retail.landing(spark, data_dir)
    captured = materialize(
        capture_records(df, retail.raw_stage_rules(), "row_id", retail.RAW_TABLE), spark, "raw-audit"
    )
    append_audit(spark, to_log_records(captured, F.current_timestamp()), new_run_dir(spark, "audit_log"))
    return captured.select(
        "step", "rule", "row_id", "attribute", "source_table", "total_rows", "status_log"
    )


AUDIT_CAPTURE_SQL = f"""WITH l AS {LANDING_SQL}, tot AS (SELECT count(*)::BIGINT AS n FROM l)
SELECT 1 AS step, 'discount_blank' AS rule, CAST(row_id AS BIGINT) AS row_id, 'discount' AS attribute,
       'raw_orders' AS source_table, tot.n AS total_rows, NULL::VARCHAR AS status_log FROM l, tot WHERE discount = ''
UNION ALL SELECT 2, 'region_blank', CAST(row_id AS BIGINT), 'region', 'raw_orders', tot.n, NULL FROM l, tot WHERE region = ''
UNION ALL SELECT 3, 'region_dashes', CAST(row_id AS BIGINT), 'region', 'raw_orders', tot.n, NULL FROM l, tot WHERE contains(region, '--')
UNION ALL SELECT 4, 'name_spaces_raw', CAST(row_id AS BIGINT), 'product_name', 'raw_orders', tot.n, NULL FROM l, tot WHERE contains(product_name, '  ')"""
