"""End-to-end batch jobs: they read inputs, write outputs to folders given as arguments and
return DataFrames describing what they produced."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medianfold.functions import exprs as X
from medianfold.operators import cleaning as C
from medianfold.operators.group_stats import twice_median
from medianfold.operators.ordering import in_order, plan_ranges
from medianfold.operators.positions import dense_positions, ordered_positions
from medianfold.operators.totals import running_totals
from medianfold.operators.running import DEFAULT_CHUNK_ROWS, running_stats, value_histogram
from medianfold.plans import reports as R
from medianfold.sources import delimited as D
from medianfold.sources.records import RECORD_FIELDS

SUMMARY_SCHEMA = "report STRING, rows BIGINT, total DECIMAL(38,2)"


def _summary(spark: SparkSession, parts: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per report: name, row count and exact sum of its total column (0 when empty).
    Each input is reduced to one row by a distributed aggregate; only those rows are combined."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("rows"),
               F.coalesce(F.sum(col), F.lit(0)).cast(X.AMOUNT_TYPE).alias("total"))
        .select(F.lit(name).alias("report"), "rows", "total")
        for name, df, col in parts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _written(spark: SparkSession, path: str, total_field: int) -> DataFrame:
    """The rows of a written report folder, read back with the line parsing rules: the exact total
    in field `total_field` of each line."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return D.parse_lines(lines).select(F.get("_fields", total_field).cast(X.AMOUNT_TYPE).alias("total"))


# Both reports from one read ---------------------------------------------------------------------

def write_both_reports(spark: SparkSession, feed: DataFrame, zip_out: str, date_out: str,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Read and clean the feed once, then write the ZIP report (seq order) and the date report
    (recipient, date-text order) as headerless pipe-delimited text folders, replacing what was
    there. Returns (report, rows, total) for the two reports, computed from what was written."""
    clean = C.clean_contributions(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        zip_rows = clean.where(F.length("zip_code") == 5).select("seq", "cmte_id", "zip_code", "amount")
        date_rows = clean.where(F.col("transaction_dt").isNotNull()).select("cmte_id", "transaction_dt", "amount")
        D.write_lines(R.zip_report_text(R.zip_report(zip_rows, chunk_rows=chunk_rows)), zip_out, order=None)
        D.write_lines(R.date_report_text(R.date_report(date_rows)), date_out, order=["cmte_id", "transaction_dt"])
    finally:
        clean.unpersist()
    # The summary is taken from the written folders, so it counts exactly what was written and
    # the reports themselves are never held in memory.
    summary = _summary(spark, [("by_zip", _written(spark, zip_out, 4), "total"),
                               ("by_date", _written(spark, date_out, 4), "total")])
    return spark.createDataFrame(summary.collect(), SUMMARY_SCHEMA)


def write_both_reports_from_text(spark: SparkSession, input_path: str, zip_out: str, date_out: str,
                                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The whole job from raw delivered files: read the pipe-delimited lines under `input_path`
    (arrival order: file name, then line), read them as records (header and blank lines skipped,
    short lines padded), and write both reports as text folders."""
    lines = D.read_text_lines(spark, input_path)
    recs = D.lenient_records(lines.withColumnRenamed("line_id", "seq").select("seq", "src_file", "line_no", "line"))
    return write_both_reports(spark, recs, zip_out, date_out, chunk_rows)


def write_report_text(lines: DataFrame, order: list[str], out: str) -> DataFrame:
    """Write rendered report lines as text files to `out`/text, in the order of the unique columns `order`.
    Returns (pos, line), each line with its place. The report is computed once."""
    placed = ordered_positions(lines, order, f"{out}/lines").select("pos", "line")
    D.write_lines(placed, f"{out}/text")
    return placed


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """(pos, line): the lines of a written report folder with their places."""
    return dense_positions(D.read_text_lines(spark, path), None, "line_id", "pos").select("pos", "line")


def running_stats_from_text(spark: SparkSession, input_path: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ZIP report straight from delivered text files, in arrival order: file, then line."""
    records = D.lenient_records(D.read_text_lines(spark, input_path).withColumnRenamed("line_id", "seq"))
    return R.running_stats_by_zip(records, chunk_rows=chunk_rows).drop("seq")


# Continuing the ZIP report with a later delivery ------------------------------------------------

def load_zip_report(spark: SparkSession, feed: DataFrame, report_dir: str, state_dir: str,
                    load_no: int, prior_state: str | None = None,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Append the ZIP report rows of `feed` to the stored report (partition load=`load_no`) and
    save the per-ZIP state after the load (value histograms) to `state_dir`. When `prior_state`
    names the state saved by the previous load, the running figures continue from it: earlier
    rows and earlier output are not read again. Returns the rows appended."""
    clean = C.clean_for_zip_report(feed)
    prior = spark.read.parquet(prior_state) if prior_state else None
    rows = R.zip_report(clean, chunk_rows=chunk_rows, prior=prior, ordered=False)
    # The state goes first: a load that failed can then be repeated without appending any row twice.
    value_histogram(clean, ["zip_code"], prior=prior).write.mode("overwrite").parquet(state_dir)
    rows.withColumn("load", F.lit(load_no)).write.mode("append").partitionBy("load").parquet(report_dir)
    return spark.read.parquet(report_dir).where(F.col("load") == load_no).drop("load").orderBy("seq")


# Merging a later delivery into the stored date report -------------------------------------------

GROUP = ["cmte_id", "transaction_dt"]
#: One row per group and load that touched it: the group's figures after that load, and how often each
#: amount (in cents) occurred, from which a later load continues.
DATE_STORE = ("cmte_id string, transaction_dt date, med2 decimal(38,0), n bigint, total decimal(38,2), "
              "amounts array<struct<value:decimal(38,0),count:bigint>>, load int")


def _latest(versions: DataFrame, *cols: str) -> DataFrame:
    """The columns `cols` of every group's last version, with the first and last load that touched it."""
    last = versions.groupBy(*GROUP).agg(F.max_by(F.struct(*cols), "load").alias("_last"),
                                        F.min("load").alias("first_load"), F.max("load").alias("last_load"))
    return last.select(*GROUP, "_last.*", "first_load", "last_load")


def merge_into_date_store(spark: SparkSession, feed: DataFrame, store: str, load_no: int) -> None:
    """Merge a delivery into the date report stored in the folder `store`; load 0 starts the store.

    Only groups that the delivery touches are written, as a new version beside the earlier ones; nothing
    stored is rewritten. A load builds on lower load numbers alone, so one that is repeated after a failure
    writes the same versions again and changes no figure."""
    amounts = value_histogram(C.clean_for_date_report(feed), GROUP)
    if load_no > 0:
        earlier = spark.read.schema(DATE_STORE).parquet(store).where(F.col("load") < load_no)
        touched = _latest(earlier.join(amounts.select(*GROUP).distinct(), GROUP, "left_semi"), "amounts")
        amounts = amounts.unionByName(touched.select(*GROUP, F.inline("amounts")))
    counted = amounts.groupBy(*GROUP, "value").agg(F.sum("count").alias("count"))
    groups = counted.groupBy(*GROUP).agg(
        F.sum("count").alias("n"), X.cents_to_amount(F.sum(F.col("value") * F.col("count"))).alias("total"),
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("amounts")).withColumn(
        "med2", twice_median("amounts", "n"))
    groups.withColumn("load", F.lit(load_no)).write.mode("append").partitionBy("load").parquet(store)


def read_date_store(spark: SparkSession, store: str, changes_of: int | None = None,
                    rounding: str = "half_even") -> DataFrame:
    """The stored date report in report order. With `changes_of`, the number of the last load, `change` tells
    whether that load 'inserted' or 'updated' a group or left it 'unchanged'."""
    groups = _latest(spark.read.schema(DATE_STORE).parquet(store), "med2", "n", "total")
    cols = [
        "cmte_id", X.format_date("transaction_dt").alias("transaction_dt"),
        X.round_median(X.median_from_twice_cents("med2"), rounding).alias("median"),
        F.col("n").alias("num_trans"), F.col("total").alias("total_amt"),
    ]
    if changes_of is not None:
        cols.append(F.when(F.col("last_load") < changes_of, "unchanged")
                    .when(F.col("first_load") == changes_of, "inserted").otherwise("updated").alias("change"))
    return groups.select(*cols).orderBy("cmte_id", "transaction_dt")


# Raw lines --------------------------------------------------------------------------------------

def ingest_lines(spark: SparkSession, lines: DataFrame, records_out: str, quarantine_out: str) -> DataFrame:
    """Store accepted 21-field records and quarantine malformed lines with their reason; blank
    lines are skipped. Returns the stored records."""
    parsed = D.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reason = D.malformed_reason(F.col("_fields"), F.col("field_count"))
        live = parsed.where(~F.col("blank"))
        live.where(reason.isNull()).select("line_id", "src_file", "line_no", *D.record_columns()).write.mode(
            "overwrite").parquet(records_out)
        live.where(reason.isNotNull()).select(
            "line_id", "src_file", "line_no", "line", F.col("field_count").cast("int").alias("field_count"),
            reason.alias("reason")).write.mode("overwrite").parquet(quarantine_out)
    finally:
        parsed.unpersist()
    return spark.read.parquet(records_out)


def scan_arrival_order(lines: DataFrame) -> DataFrame:
    """(line_id, pos): dense place of every non-blank line by file name, then line number."""
    live = lines.where(~D.is_blank(D.strip_cr(F.col("line")))).select("line_id", "src_file", "line_no")
    return dense_positions(live, "src_file", "line_no", "pos").select("line_id", "pos")


def arrival_key(records: DataFrame, file_col: str = "src_file", line_col: str = "line_no") -> DataFrame:
    """Add `seq`, a BIGINT that orders rows by file name, then line number: the file's rank in
    name order (a small table of distinct names) times 2^32, plus the line number."""
    files = records.select(file_col).distinct()
    ranked = files.withColumn("_file_rank", F.row_number().over(Window.orderBy(file_col)) - 1)
    return records.join(ranked, file_col).withColumn(
        "seq", F.col("_file_rank").cast("bigint") * F.lit(1 << 32) + F.col(line_col).cast("bigint")
    ).drop("_file_rank")


def running_stats_from_lines(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ZIP report straight from raw lines of several files, arrival order being file name,
    then line number."""
    recs = arrival_key(D.lenient_records(lines))
    clean = recs.where(C.is_clean() & X.zip_is_valid("zip_code")).select(
        "seq", "src_file", "line_no", "cmte_id", X.zip_prefix("zip_code").alias("zip_code"),
        X.parse_amount("transaction_amt").alias("amount"),
    )
    r = running_stats(clean, ["zip_code"], "seq", "amount", chunk_rows=chunk_rows)
    out = r.select(
        "src_file", "line_no", "cmte_id", "zip_code",
        X.round_median(X.median_from_twice_cents("med2")).alias("run_med"),
        F.col("n").alias("num_zip_trans"), F.col("total").alias("total_zip_amt"), "seq",
    )
    return in_order(out, "seq", plan_ranges(clean, "seq")).drop("seq")


def stats_by_recipient_date_from_lines(lines: DataFrame) -> DataFrame:
    """The date report straight from raw lines."""
    return R.date_report(C.clean_for_date_report(D.lenient_records(lines)))


# Several deliveries -----------------------------------------------------------------------------

def union_batches(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Append a later batch to earlier records by column name; duplicates kept, batch order."""
    return earlier.unionByName(later).orderBy("batch_no", "seq")


def running_stats_all_deliveries(earlier: DataFrame, later: DataFrame,
                                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The ZIP report over all deliveries together, in seq order."""
    return R.running_stats_by_zip(earlier.unionByName(later), chunk_rows=chunk_rows)


def repeated_deliveries(feed: DataFrame) -> DataFrame:
    """Rows whose record was delivered before: `seq`, `src_file`, where it came first (`first_seq`,
    `first_file`) and `copy_no`, its place among the record's deliveries. Records are equal when all 21
    fields are; null and '' count as equal.

    Records are compared by two 64-bit hashes, so that no wide row is moved, and a record delivered very
    often is numbered block by block."""
    fields = [F.coalesce(F.col(c), F.lit("")) for c in RECORD_FIELDS]
    keys = ["key1", "key2"]
    rows = feed.select("seq", "src_file", F.xxhash64(*fields).alias("key1"), F.xxhash64(F.lit(7), *fields).alias("key2"))
    firsts = rows.groupBy(*keys).agg(F.min(F.struct("seq", "src_file")).alias("first"), F.count(F.lit(1)).alias("times"))
    again = rows.join(firsts.where(F.col("times") > 1), keys)
    return running_totals(again, keys).where(F.col("n") > 1).select(
        "seq", "src_file", F.col("first.seq").alias("first_seq"), F.col("first.src_file").alias("first_file"),
        F.col("n").alias("copy_no"))
