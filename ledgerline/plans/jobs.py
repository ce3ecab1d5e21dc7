"""The whole retail pipeline: landing extracts -> clean -> validated -> star -> KPIs.

The order lines are stored three times: as typed, clean and validated.  Steps that work row by row are not stored; they run
again for each reader, which costs less than writing the table.  A lost
executor recomputes only the current stage.  The jobs delete what they stored
for their own use and keep the snapshots.  All audit records of a run go to
one append-only log, which several runs can share.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import halve_space_runs
from ledgerline.operators import checks, dedup, relations, repair
from ledgerline.operators.audit import AuditRule, audit_capture, rule_hits, stored_rules, to_log_records
from ledgerline.operators.contract import Contract, ContractViolation, breaks_row_rules, failed_row_rules
from ledgerline.plans import retail
from ledgerline.plans.clean_reports import (
    apply_postal_patch,
    bounds_of,
    identity_rules,
    invalid_row_rule,
    label_outliers,
    name_rewrite_rules,
    outlier_rule,
    postal_patch_rule,
    region_imputed_rule,
    resolved_identity,
    with_identity,
)
from ledgerline.plans.landing_reports import place_lookup, split_places
from ledgerline.plans.mart import publish_star
from ledgerline.sources.audit_store import append_run, read_audit_log
from ledgerline.sources.snapshot import snapshot_table
from ledgerline.sources.tables import materialize, new_run_dir, temporary_tables

CLEAN_COLUMNS = retail.ORDER_COLUMNS + ["discount_flag"]
VALIDATED_COLUMNS = CLEAN_COLUMNS + ["canonical_id", "product_id_std", "flag_percentiles"]


@dataclass
class Run:
    """Where one pipeline run keeps its snapshots, audit log and quarantine."""

    root: str
    logged_at: Column
    log_path: str | None = None
    pending: list[DataFrame] = field(default_factory=list)
    unique: list[DataFrame] = field(default_factory=list)
    sizes: set[tuple[str, int]] = field(default_factory=set)
    stages: list[tuple[str, DataFrame]] = field(default_factory=list)

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Remember a stage so its size can be reported."""
        self.stages.append((name, df))
        return df

    @property
    def audit_log(self) -> str:
        return self.log_path or f"{self.root}/audit_log"

    def snapshot(self, df: DataFrame, name: str) -> DataFrame:
        return snapshot_table(df, f"{self.root}/snapshots/{name}")

    def log(self, df: DataFrame, rules: list[AuditRule], source_table: str, total_rows: int,
            unique_ids: bool = False) -> None:
        """Queue the audit records of ``rules`` on ``df``; :meth:`flush` stores them.

        ``unique_ids`` says that no two rows of ``df`` share an id, so that no two records are equal.
        """
        captured = audit_capture(df, rules, "row_id", source_table, F.lit(total_rows))
        (self.unique if unique_ids else self.pending).append(to_log_records(captured, self.logged_at))
        self.sizes.add((source_table, total_rows))

    def flush(self, spark: SparkSession) -> None:
        """Append all queued records to the log in one write."""
        if self.sizes:
            append_run(spark, self.pending, self.unique, self.sizes, self.audit_log)
            self.pending, self.unique, self.sizes = [], [], set()


def new_run(spark: SparkSession, name: str = "pipeline", audit_log: str | None = None) -> Run:
    """A run with a new folder; it appends to ``audit_log``, or to a log of its own."""
    return Run(new_run_dir(spark, name), F.current_timestamp(), audit_log)


def clean_stage(spark: SparkSession, landing: DataFrame, run: Run, flush: bool = True) -> DataFrame:
    """Landing text to the 20-column clean table, logging rules 1 to 15."""
    return clean_typed(spark, run.snapshot(retail.conform(landing), "raw_orders"), run, flush)


def mark_lines(raw: DataFrame) -> DataFrame:
    """Typed lines with their missing discounts and regions marked and the spaces in names halved."""
    return repair.mark_missing(
        raw,
        {
            "discount": (F.col("discount") == "", retail.BLANK_MARK),
            "region": ((F.col("region") == "") | F.col("region").contains("--"), retail.UNKNOWN_REGION),
        },
    ).withColumn("product_name", halve_space_runs("product_name"))


def clean_typed(spark: SparkSession, raw: DataFrame, run: Run, flush: bool = True) -> DataFrame:
    """Stored typed lines to the 20-column clean table, logging rules 1 to 15.

    Without ``flush`` the audit records stay queued for a later stage to store.
    """
    run.record("raw", raw)
    # Row rules of the clean contract quarantine lines; uniqueness is checked after deduplication.
    contract = retail.clean_contract()
    row_contract = Contract(required=contract.required, lengths=contract.lengths,
                            non_negative=contract.non_negative)
    raw_rules = retail.raw_stage_rules()
    name_rule = AuditRule(5, "name_spaces_clean", "product_name", F.col("product_name").contains("  "),
                          "double spaces in name", "replace with single space")
    marked = mark_lines(raw.withColumn("__raw_rules", rule_hits(raw_rules))).withColumn("failed_rules", failed_row_rules(row_contract))
    trimmed = repair.trim_all(marked, retail.ORDER_COLUMNS).withColumn("__name_rule", rule_hits([name_rule]))
    lines = trimmed.withColumn("product_name", halve_space_runs("product_name"))

    # One pass notes what later steps ask of each line, so they need not read and repair whole lines again.
    # No repair below changes a column before its own rule has seen it, so this holds for all rules.
    discount_rule = AuditRule(12, "discount_imputed", "discount", F.col("discount") == retail.BLANK_MARK,
                              "discount imputed", "set to 0 and flag NO")
    repair_rules = [*retail.category_rules(), discount_rule, region_imputed_rule(), *name_rewrite_rules()]
    notes = materialize(lines.select(
        "row_id", "state", "postal_code", "region", "failed_rules", "__raw_rules", "__name_rule",
        rule_hits(repair_rules).alias("__repair_rules"), F.xxhash64(*retail.TUPLE_COLUMNS).alias("tuple_hash"),
    ), spark, "line-notes")
    fits = F.col("failed_rules").isNull()
    held_back = run.record("quarantined", notes.filter(~fits).select("row_id", "failed_rules"))
    accepted = notes.filter(fits)
    raw_rows, accepted_rows = notes.agg(F.count(F.lit(1)), F.count_if(fits)).first()
    run.log(notes, stored_rules(raw_rules, "__raw_rules"), retail.RAW_TABLE, raw_rows)
    run.log(held_back, [AuditRule(21, "contract_quarantine", "ALL", F.lit(True),
                                  F.concat(F.lit("breaks "), F.array_join("failed_rules", ", ")),
                                  "quarantine line")], retail.CLEAN_TABLE, raw_rows)
    run.log(accepted, stored_rules([name_rule], "__name_rule"), retail.CLEAN_TABLE, accepted_rows)

    # Only lines that share an id or a hash are compared; all others are unique.
    ids = dedup.open_ids(accepted, "row_id", "tuple_hash")
    alone, compared = (
        repair.trim_all(mark_lines(part).filter(~breaks_row_rules(row_contract)), retail.ORDER_COLUMNS)
        .withColumn("product_name", halve_space_runs("product_name"))
        for part in dedup.split_by_ids(raw.select(*retail.ORDER_COLUMNS), ids, "row_id")
    )
    flags = dedup.duplicate_flags(materialize(compared, spark, "compared-lines"), retail.TUPLE_COLUMNS, "row_id")
    kept, removed = dedup.split_flags(flags, retail.ORDER_COLUMNS)
    removed = run.record("duplicates_removed", removed)
    dup_rule = AuditRule(6, "duplicate_row", "ALL", F.lit(True), "duplicate row", "delete surplus copy")
    run.log(removed, [dup_rule], retail.CLEAN_TABLE, accepted_rows)
    if kept.groupBy("row_id").count().filter("count > 1").limit(1).count():
        raise ContractViolation("row_id is not unique after deduplication")
    unique_rows = accepted_rows - flags.agg(F.coalesce(F.sum("__removed"), F.lit(0))).first()[0]
    noted = ["row_id", "__repair_rules"]
    unique = run.record("deduplicated", dedup.split_by_ids(accepted.select(*noted), ids, "row_id")[0].unionByName(
        kept.select("row_id", rule_hits(repair_rules).alias("__repair_rules"))))
    run.log(unique, stored_rules(repair_rules, "__repair_rules"), retail.CLEAN_TABLE, unique_rows, unique_ids=True)

    recoded = repair.recode_values(alone.unionByName(kept), "category", retail.CATEGORY_SYNONYMS)
    imputed = repair.impute_with_flag(
        recoded, "discount", F.col("discount") == retail.BLANK_MARK, F.lit(0).cast("decimal(4,2)"),
        retail.discount_value(F.col("discount")), "discount_flag",
    )

    # Copies of a line have its region, so they may stay among the peers.
    regions = relations.impute_from_peers(imputed, "region", ["state", "postal_code"], retail.UNKNOWN_REGION,
                                          salt_source=F.xxhash64("row_id"), peers=accepted)
    clean = repair.rewrite_text(regions, "product_name", retail.NAME_REWRITES)
    stored = run.record("clean", run.snapshot(clean.select(*CLEAN_COLUMNS), "clean_orders"))
    if flush:
        run.flush(spark)
    return stored


def clean_and_validate(spark: SparkSession, raw: DataFrame, run: Run) -> tuple[DataFrame, DataFrame]:
    """``(clean, validated)`` from stored typed lines; the audit records of both stages are stored in one write."""
    clean = clean_typed(spark, raw, run, flush=False)
    return clean, validate_stage(spark, clean, run, unique_ids=True)[0]


def run_stages(spark: SparkSession, landing: DataFrame, run: Run) -> tuple[DataFrame, DataFrame]:
    """``(clean, validated)`` from landing text."""
    return clean_and_validate(spark, run.snapshot(retail.conform(landing), "raw_orders"), run)


def validate_stage(spark: SparkSession, clean: DataFrame, run: Run,
                   keep_discount_above_one: bool = True, unique_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean table to the 23-column validated table, logging rules 16 to 20.

    ``unique_ids`` says that no two lines of ``clean`` share a ``row_id``, as cleaning makes sure.
    Returns ``(validated, removed)``; removed lines have the clean columns.  Id frequencies count every clean
    line, including lines deleted later; percentiles use the lines that
    remain.
    """
    clean_rows = clean.count()
    run.log(clean, [postal_patch_rule()], retail.CLEAN_TABLE, clean_rows, unique_ids)
    patched = apply_postal_patch(clean)

    rows = with_identity(patched, resolved_identity(patched))
    run.log(rows, [*identity_rules(), invalid_row_rule()], retail.CLEAN_TABLE, clean_rows, unique_ids)

    # The bounds need no identity, so they are found without that join.
    rules = retail.business_rules(keep_discount_above_one)
    valid, removed = checks.drop_invalid(patched, rules)
    run.record("invalid_removed", removed)
    kept, _ = checks.drop_invalid(rows, rules)
    labelled = label_outliers(kept, bounds_of(valid))
    validated = run.record("validated", run.snapshot(labelled.select(*VALIDATED_COLUMNS), "validated_orders"))
    run.log(validated, [outlier_rule()], retail.CLEAN_TABLE, validated.count(), unique_ids)
    run.record("outlier_flagged", validated.filter(F.col("flag_percentiles") != "OK"))
    run.flush(spark)
    return validated, removed


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts to the clean table (snapshots and audit log in a new run folder)."""
    run = new_run(spark, "clean-job")
    with temporary_tables(spark):
        clean = clean_stage(spark, retail.landing(spark, data_dir), run)
        place_report(clean, place_lookup(spark, data_dir), run)
    return clean


def clean_csv_files(spark: SparkSession, extracts: list[str], places: str) -> DataFrame:
    """The cleaning job on headered CSV files: any number of order extracts, and the place list."""
    run = new_run(spark, "clean-csv")
    with temporary_tables(spark):
        clean = clean_stage(spark, retail.landing_csv(spark, extracts), run)
        place_report(clean, split_places(retail.place_list_csv(spark, places)).distinct(), run)
    return clean


def place_report(clean: DataFrame, lookup: DataFrame, run: Run) -> DataFrame:
    """Store the states and cities of the clean table missing from the place list."""
    report = relations.unmatched_values(clean, lookup, [("state", "state", "state"), ("city", "city", "city")])
    report.write.mode("errorifexists").parquet(f"{run.root}/reports/unmatched_places")
    return report


def validate_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean snapshot to the validated table (snapshot and audit log in a new run folder)."""
    run = new_run(spark, "validate-job")
    with temporary_tables(spark):
        validated, _ = validate_stage(spark, retail.clean_snapshot(spark, data_dir), run)
    return validated


def end_to_end_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing extracts through cleaning, validation and the star schema to the KPI view."""
    run = new_run(spark, "end-to-end")
    with temporary_tables(spark):
        clean, validated = run_stages(spark, retail.landing(spark, data_dir), run)
        place_report(clean, place_lookup(spark, data_dir), run)
    publish_star(spark, validated, f"{run.root}/star")
    return spark.table("kpi_core")


def stage_sizes(run: Run) -> DataFrame:
    """(step, stage, row_count) for every stage a run recorded, in run order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), "row_count"
        )
        for i, (name, df) in enumerate(run.stages)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def pipeline_row_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through one run of cleaning and validation.

    Shows how landing lines become validated lines: lines typed, held back
    by the contract, removed as duplicates, kept after deduplication, clean,
    removed as invalid, validated, and flagged as outliers.
    """
    run = new_run(spark, "row-flow")
    with temporary_tables(spark):
        run_stages(spark, retail.landing(spark, data_dir), run)
        return run.snapshot(stage_sizes(run), "row_flow")


def removed_lines(run: Run) -> DataFrame:
    """(stage, row_id, reason) for every line a run held back or removed."""
    stages = dict(run.stages)
    held = stages["quarantined"].select(
        F.lit("quarantined").alias("stage"), "row_id",
        F.concat(F.lit("breaks "), F.array_join("failed_rules", ", ")).alias("reason"),
    )
    copies = stages["duplicates_removed"].select(
        F.lit("duplicate").alias("stage"), "row_id", F.lit("duplicate row").alias("reason")
    )
    invalid = stages["invalid_removed"].select(
        F.lit("invalid").alias("stage"), "row_id",
        checks.first_rule_label(retail.business_rules(), retail.OK_LABEL).alias("reason"),
    )
    return held.unionByName(copies).unionByName(invalid)


def pipeline_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line one run of cleaning and validation held back or removed, and why.

    Lines breaking the clean contract are held back with the rules they
    break, surplus copies are removed as duplicates, and invalid lines with
    the first business rule they break.
    """
    run = new_run(spark, "removals")
    with temporary_tables(spark):
        run_stages(spark, retail.landing(spark, data_dir), run)
        return run.snapshot(removed_lines(run), "removed_lines")


# -- audit coverage ----------------------------------------------------------

# The solution text each removing audit rule writes, by the removal stage it records.
REMOVAL_SOLUTIONS = {
    "quarantined": "quarantine line",
    "duplicate": "delete surplus copy",
    "invalid": "delete row",
}


def coverage_of(removed: DataFrame, log: DataFrame) -> DataFrame:
    """Per removal stage, how far the audit log accounts for the removed lines.

    ``removed`` holds (stage, row_id, ...) per removed line, ``log`` the
    audit records.  Ids are matched within a stage, once per distinct id
    (identical records are stored once), with NULL ids matching each other.
    Columns: ``removed_lines``, ``removed_ids``, ``logged_ids`` (removed ids
    with a removal record), ``unlogged_ids`` (removed ids without one) and
    ``logged_not_removed`` (ids with a removal record whose line was kept).
    Both sides are stacked and grouped once on (stage, id) instead of
    joined: grouping matches NULL ids without a NULL-safe join, and partial
    aggregation collapses a hot id map-side before the shuffle.
    """
    stage_of = F.create_map(*[F.lit(v) for pair in REMOVAL_SOLUTIONS.items() for v in pair[::-1]])
    lines = removed.select("stage", F.col("row_id").cast("bigint").alias("row_id"),
                           F.lit(1).cast("bigint").alias("lines"), F.lit(False).alias("logged"))
    logged = (log.filter(F.col("solution").isin(*REMOVAL_SOLUTIONS.values()))
              .select(stage_of[F.col("solution")].alias("stage"), F.col("row_id").cast("bigint").alias("row_id"),
                      F.lit(0).cast("bigint").alias("lines"), F.lit(True).alias("logged")))
    per_id = (lines.unionByName(logged).groupBy("stage", "row_id")
              .agg(F.sum("lines").alias("lines"), F.bool_or("logged").alias("logged"))
              .withColumn("removed", F.col("lines") > 0))
    return per_id.groupBy("stage").agg(
        F.sum("lines").cast("bigint").alias("removed_lines"),
        F.count_if("removed").alias("removed_ids"),
        F.count_if(F.col("removed") & F.col("logged")).alias("logged_ids"),
        F.count_if(F.col("removed") & ~F.col("logged")).alias("unlogged_ids"),
        F.count_if(~F.col("removed") & F.col("logged")).alias("logged_not_removed"),
    )


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one run's audit log records every line the run removed, per removal stage.

    Runs cleaning and validation, then compares the lines each stage held
    back or removed with the removal records in the run's stored audit log.
    ``unlogged_ids`` above zero means a removal left no trace; a positive
    ``logged_not_removed`` means the log claims removals that did not
    happen (invalid lines the business rules label but keep, such as a
    discount above 1).
    """
    run = new_run(spark, "audit-coverage")
    with temporary_tables(spark):
        run_stages(spark, retail.landing(spark, data_dir), run)
        return run.snapshot(coverage_of(removed_lines(run), read_audit_log(spark, run.audit_log)), "audit_coverage")
