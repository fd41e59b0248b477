"""Staging the export, and the reports that watch its quality.

``stage_purchases`` turns raw export rows into one typed row per line and
stores them once, so that all mart jobs of a run read the same input.  The
other jobs here report on the raw lines: what fails validation, how late
lines arrive, which files were delivered twice and which transactions were
re-sent with changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions import MISSING_TOKENS, is_missing_text, normalize_variant, strict_date
from tokomart.operators.lines import distinct_lines, export_order, staged_lines, valid_lines
from tokomart.schema import SOURCE_COLUMNS, STAGED_COLUMNS, TEXT_COLUMNS
from tokomart.session import run_folder
from tokomart.sources.export import read_export, read_table
from tokomart.sources.publish import Publisher, read_published


def write_staged(spark: SparkSession, raw: DataFrame, stage_root: str) -> DataFrame:
    """Stages typed lines under ``stage_root`` and returns them read back.

    The staged rows keep the exported date text as ``raw_date`` so that
    quarantined lines can be reported as they arrived.

    The new copy is written as a new version and committed only when it is
    complete, so a failed read or write never leaves partial input staged,
    and readers keep seeing the previous copy until then.
    """
    publisher = Publisher(spark, stage_root)
    staged = publisher.write("staged_purchases", staged_lines(raw, keep_raw_date=True))
    publisher.commit()
    return staged


def stage_for_run(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Types and de-duplicates lines once for several steps of one run, in a folder of its own."""
    folder = run_folder(spark, "staged_lines")
    staged_lines(raw, keep_raw_date=True).write.parquet(folder)
    return spark.read.parquet(folder)


def read_staged(spark: SparkSession, stage_root: str) -> DataFrame:
    return read_published(spark, stage_root, "staged_purchases")


def stage_purchases(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Reads the export, types it and stages one row per line."""
    root = stage_root or run_folder(spark, "stage")
    return write_staged(spark, read_export(spark, data_dir), root).select(*STAGED_COLUMNS)


# Validation rules of a line: (reason, failing condition on typed + raw columns).
def quarantine_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_date", F.col("transaction_date").isNull()),
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_amount", F.col("total_amount").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("missing_factor", F.col("sales_factor").isNull()),
    ]


def quarantined(staged_with_raw: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per line and failed rule, with the exported date text."""
    rules = rules or quarantine_rules()
    if "raw_date" not in staged_with_raw.columns:
        staged_with_raw = staged_with_raw.withColumn("raw_date", F.lit(None).cast("string"))
    reasons = F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules])
    tagged = staged_with_raw.select(
        "line_no", "export_date", "transaction_id", "raw_date", F.explode(F.array_compact(reasons)).alias("reason")
    )
    return tagged.select("line_no", "export_date", "transaction_id", "reason", "raw_date")


def purchases_quarantine(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Lines that fail validation, one row per reason, written to their own table."""
    needed = ["line_no", "export_date", "transaction_id", "transaction_date", "customer_id", "total_amount",
              "product_id", "sales_factor"]
    lines = staged_lines(read_export(spark, data_dir), keep_raw_date=True, columns=needed)
    publisher = Publisher(spark, out_root or run_folder(spark, "quarantine"))
    result = publisher.write("quarantine", quarantined(lines))
    publisher.commit()
    return result


def preview(staged: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in export order (a distributed top-k)."""
    return staged.orderBy("export_date", "line_no").limit(n)


def first_lines(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` export lines, typed, without de-duplicating the whole export.

    The first ``n`` distinct line keys come from a two-column distinct and a
    top-k; only the rows with those keys (at most ``n`` lines and their
    copies) are then typed and de-duplicated.
    """
    keys = raw.select("export_date", "line_no").distinct().orderBy("export_date", "line_no").limit(n)
    chosen = raw.join(F.broadcast(keys), ["export_date", "line_no"], "left_semi")
    return preview(staged_lines(chosen.select(*raw.columns)), n)


def purchases_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five typed export lines."""
    return first_lines(read_export(spark, data_dir))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Missing and invalid values per export file and source column.

    Each row is first reduced to its export date, line number and one flag
    per check; copies of a line have the same flags, so de-duplicating
    these narrow rows counts every line once without shuffling its text.
    One aggregation per export date then computes every count, which is
    unpivoted to one row per column.
    """
    flags = []
    for name in SOURCE_COLUMNS:
        if name in TEXT_COLUMNS or name == "transaction_date":
            flags.append(is_missing_text(name).alias(f"m_{name}"))
        else:
            flags.append(F.col(name).isNull().alias(f"m_{name}"))
    date_text = F.col("transaction_date")
    flags.append((~is_missing_text(date_text) & strict_date(date_text).isNull()).alias("bad_date"))
    lines = raw.select("export_date", "line_no", *flags).distinct()
    aggs = [F.count(F.lit(1)).alias("lines")]
    aggs += [F.count_if(f"m_{name}").alias(f"m_{name}") for name in SOURCE_COLUMNS]
    aggs.append(F.count_if("bad_date").alias("bad_dates"))
    per_file = lines.groupBy("export_date").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"m_{name}").alias("missing"),
                (F.col("bad_dates") if name == "transaction_date" else F.lit(0).cast("bigint")).alias("invalid"),
            )
            for name in SOURCE_COLUMNS
        ]
    )
    return per_file.select("export_date", "lines", F.inline(rows)).select(
        "export_date", "column_name", "lines", "missing", "invalid"
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and invalid values per source column and export file."""
    return quality_profile(read_export(spark, data_dir))


LATENESS_COLUMNS = ("export_date", "line_no", "transaction_date")


def lateness(staged: DataFrame) -> DataFrame:
    """Per export file: lines, lines for purchases over a day old, and how late."""
    late_days = F.date_diff(F.col("export_date"), F.col("transaction_date"))
    is_late = late_days > 1
    return staged.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_late).alias("late_lines"),
        F.max(F.when(is_late, late_days)).cast("int").alias("max_lateness"),
        F.min(F.when(is_late, F.col("transaction_date"))).alias("oldest_date"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late data per export file."""
    return lateness(staged_lines(read_export(spark, data_dir), columns=LATENESS_COLUMNS))


def redeliveries(raw: DataFrame) -> DataFrame:
    """Export files that delivered some line more than once."""
    copies = raw.groupBy("export_date", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = copies.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("copies") > 1).alias("duplicated_lines"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
    )
    return per_file.where(F.col("duplicated_lines") > 0)


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files that delivered the same lines more than once."""
    return redeliveries(read_export(spark, data_dir).select("export_date", "line_no"))


# Fields compared between a transaction's first and newest line.
COMPARED_FIELDS = (
    "customer_id",
    "transaction_date",
    "total_amount",
    "payment_method",
    "shipping_method",
    "delivery_time",
    "coupon_code",
    "city",
    "product_id",
    "sales_factor",
)


def corrections(lines: DataFrame) -> DataFrame:
    """Transactions whose first and newest lines differ, with the changed fields.

    ``lines`` are distinct raw lines (text and date compared as exported).
    One aggregation per transaction keeps the first and last line by export
    order; both are bounded, so a transaction with many versions is cheap.
    """
    fields = F.struct(*[F.col(c) for c in COMPARED_FIELDS], F.col("line_no"))
    per_tx = lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(fields, export_order()).alias("_first"),
        F.max_by(fields, export_order()).alias("_last"),
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in COMPARED_FIELDS])
    )
    out = per_tx.where(F.col("versions") >= 2).select(
        "transaction_id",
        "versions",
        F.array_sort(changed).alias("changed"),
        F.col("_first.line_no").alias("first_line"),
        F.col("_last.line_no").alias("last_line"),
    )
    return out.where(F.size("changed") > 0)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent transactions with changed values, and which fields changed."""
    return corrections(distinct_lines(read_export(spark, data_dir)))


VARIANT_COLUMNS = ("city", "payment_method", "shipping_method", "coupon_code")


def text_variants(staged: DataFrame, columns=VARIANT_COLUMNS) -> DataFrame:
    """Raw values per column with their folded form and number of sibling variants."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    values = staged.select(F.inline(pairs)).where(F.col("raw_value").isNotNull())
    counted = values.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines"))
    counted = counted.withColumn("normalized", normalize_variant("raw_value"))
    w = Window.partitionBy("column_name", "normalized")
    return counted.select(
        "column_name", "raw_value", "normalized", "lines", F.count(F.lit(1)).over(w).alias("variants")
    )


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of categorical text that merge once trimmed and case-folded."""
    return text_variants(staged_lines(read_export(spark, data_dir), columns=VARIANT_COLUMNS))


def committed_marks(load_log: DataFrame) -> DataFrame:
    """Per job: the latest ``committed_through`` of its succeeded runs (null if none)."""
    ok = F.col("status") == "succeeded"
    return load_log.groupBy("job").agg(F.max(F.when(ok, F.col("committed_through"))).alias("mark"))


def pending(load_log: DataFrame, staged: DataFrame) -> DataFrame:
    """Per job, the export files after its committed mark, with line counts."""
    per_file = lateness(staged).select("export_date", "lines", "late_lines")
    marks = F.broadcast(committed_marks(load_log))
    cond = marks["mark"].isNull() | (per_file["export_date"] > marks["mark"])
    return marks.join(per_file, cond, "inner").select("job", "export_date", "lines", "late_lines")


def pending_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files not yet committed, per scheduled job."""
    staged = staged_lines(read_export(spark, data_dir), columns=LATENESS_COLUMNS)
    return pending(read_table(spark, data_dir, "load_log"), staged)


def archive(spark: SparkSession, staged: DataFrame, archive_root: str) -> DataFrame:
    """Writes valid lines partitioned by purchase year and month.

    Only the partitions present in ``staged`` are replaced (dynamic
    partition overwrite); other months of the archive stay.  Returns the
    per-partition summary of the archive.
    """
    valid = valid_lines(staged).withColumns(
        {"year": F.year("transaction_date"), "month": F.month("transaction_date")}
    )
    # each task writes few months, and a large month is split over several tasks
    (
        valid.repartitionByRange("year", "month", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(archive_root)
    )
    stored = spark.read.schema(valid.schema).parquet(archive_root)
    summary = stored.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("total_amount")
    )
    return summary.select(
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("year_month"), "lines", "total_amount"
    )


def partitioned_purchase_archive(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archives valid lines by purchase month; returns lines and amount per partition."""
    root = archive_root or run_folder(spark, "archive")
    return archive(spark, staged_lines(read_export(spark, data_dir)), root)



def _sql_text(name: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {name} IN ({tokens}) THEN NULL ELSE {name} END"


# DuckDB common table expressions over a ``purchases`` view: ``lines`` (one row
# per line_no), ``staged`` (typed lines with ``raw_date``), ``valid`` and
# ``cur`` (current purchases: the newest valid line of each transaction).
STAGED_LINES_SQL = f"""
WITH lines AS (
  SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY export_date) = 1
), staged AS (
  SELECT transaction_id, customer_id,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
         total_amount,
         {_sql_text('payment_method')} AS payment_method,
         {_sql_text('shipping_method')} AS shipping_method,
         {_sql_text('delivery_time')} AS delivery_time,
         {_sql_text('coupon_code')} AS coupon_code,
         {_sql_text('city')} AS city,
         product_id, sales_factor, export_date, line_no, transaction_date AS raw_date
  FROM lines
), valid AS (
  SELECT * FROM staged WHERE transaction_date IS NOT NULL
), cur AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_date DESC, line_no DESC) = 1
)
"""

STAGE_PURCHASES_SQL = STAGED_LINES_SQL + "SELECT * EXCLUDE (raw_date) FROM staged"

PURCHASES_QUARANTINE_SQL = STAGED_LINES_SQL + """
SELECT line_no, export_date, transaction_id, reason, raw_date FROM (
  SELECT *, unnest([
    CASE WHEN transaction_date IS NULL THEN 'bad_date' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN total_amount IS NULL THEN 'missing_amount' END,
    CASE WHEN product_id IS NULL THEN 'missing_product' END,
    CASE WHEN sales_factor IS NULL THEN 'missing_factor' END]) AS reason
  FROM staged) WHERE reason IS NOT NULL
"""

PURCHASES_PREVIEW_SQL = STAGED_LINES_SQL + """
SELECT * EXCLUDE (raw_date) FROM staged ORDER BY export_date, line_no LIMIT 5
"""

LATE_ARRIVALS_SQL = STAGED_LINES_SQL + """
SELECT export_date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE export_date - transaction_date > 1) AS late_lines,
       CAST(MAX(export_date - transaction_date) FILTER (WHERE export_date - transaction_date > 1) AS INTEGER)
         AS max_lateness,
       MIN(transaction_date) FILTER (WHERE export_date - transaction_date > 1) AS oldest_date
FROM staged GROUP BY export_date
"""

REDELIVERED_LINES_SQL = """
WITH c AS (SELECT export_date, line_no, COUNT(*) AS n FROM purchases GROUP BY ALL)
SELECT export_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE n > 1) AS duplicated_lines,
       CAST(SUM(n - 1) AS BIGINT) AS extra_rows
FROM c GROUP BY export_date HAVING COUNT(*) FILTER (WHERE n > 1) > 0
"""

TRANSACTION_CORRECTIONS_SQL = """
WITH lines AS (
  SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY export_date) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY export_date, line_no) AS r1,
            row_number() OVER (PARTITION BY transaction_id ORDER BY export_date DESC, line_no DESC) AS r2,
            COUNT(*) OVER (PARTITION BY transaction_id) AS versions
  FROM lines
), pair AS (
  SELECT f.transaction_id, f.versions, f.line_no AS first_line, l.line_no AS last_line,
    list_sort(list_filter([
      CASE WHEN f.customer_id IS DISTINCT FROM l.customer_id THEN 'customer_id' END,
      CASE WHEN f.transaction_date IS DISTINCT FROM l.transaction_date THEN 'transaction_date' END,
      CASE WHEN f.total_amount IS DISTINCT FROM l.total_amount THEN 'total_amount' END,
      CASE WHEN f.payment_method IS DISTINCT FROM l.payment_method THEN 'payment_method' END,
      CASE WHEN f.shipping_method IS DISTINCT FROM l.shipping_method THEN 'shipping_method' END,
      CASE WHEN f.delivery_time IS DISTINCT FROM l.delivery_time THEN 'delivery_time' END,
      CASE WHEN f.coupon_code IS DISTINCT FROM l.coupon_code THEN 'coupon_code' END,
      CASE WHEN f.city IS DISTINCT FROM l.city THEN 'city' END,
      CASE WHEN f.product_id IS DISTINCT FROM l.product_id THEN 'product_id' END,
      CASE WHEN f.sales_factor IS DISTINCT FROM l.sales_factor THEN 'sales_factor' END], lambda x: x IS NOT NULL))
      AS changed
  FROM ranked f JOIN ranked l ON f.transaction_id = l.transaction_id AND f.r1 = 1 AND l.r2 = 1
  WHERE f.versions >= 2
)
SELECT transaction_id, versions, changed, first_line, last_line FROM pair WHERE len(changed) > 0
"""

DATA_QUALITY_PROFILE_SQL = STAGED_LINES_SQL + """
, per AS (
  SELECT l.export_date, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE l.transaction_id IS NULL) AS transaction_id,
    COUNT(*) FILTER (WHERE l.customer_id IS NULL) AS customer_id,
    COUNT(*) FILTER (WHERE l.total_amount IS NULL) AS total_amount,
    COUNT(*) FILTER (WHERE s.payment_method IS NULL) AS payment_method,
    COUNT(*) FILTER (WHERE s.shipping_method IS NULL) AS shipping_method,
    COUNT(*) FILTER (WHERE s.delivery_time IS NULL) AS delivery_time,
    COUNT(*) FILTER (WHERE s.coupon_code IS NULL) AS coupon_code,
    COUNT(*) FILTER (WHERE s.city IS NULL) AS city,
    COUNT(*) FILTER (WHERE l.product_id IS NULL) AS product_id,
    COUNT(*) FILTER (WHERE l.sales_factor IS NULL) AS sales_factor,
    COUNT(*) FILTER (WHERE l.transaction_date IS NULL OR l.transaction_date IN (
      '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
      'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS date_missing,
    COUNT(*) FILTER (WHERE l.transaction_date IS NOT NULL AND l.transaction_date NOT IN (
      '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
      'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND s.transaction_date IS NULL) AS date_invalid
  FROM lines l JOIN staged s USING (line_no) GROUP BY l.export_date
)
SELECT export_date, column_name, lines, missing, invalid FROM (
  SELECT export_date, lines, 'transaction_id' AS column_name, transaction_id AS missing, 0 AS invalid FROM per
  UNION ALL SELECT export_date, lines, 'customer_id', customer_id, 0 FROM per
  UNION ALL SELECT export_date, lines, 'transaction_date', date_missing, date_invalid FROM per
  UNION ALL SELECT export_date, lines, 'total_amount', total_amount, 0 FROM per
  UNION ALL SELECT export_date, lines, 'payment_method', payment_method, 0 FROM per
  UNION ALL SELECT export_date, lines, 'shipping_method', shipping_method, 0 FROM per
  UNION ALL SELECT export_date, lines, 'delivery_time', delivery_time, 0 FROM per
  UNION ALL SELECT export_date, lines, 'coupon_code', coupon_code, 0 FROM per
  UNION ALL SELECT export_date, lines, 'city', city, 0 FROM per
  UNION ALL SELECT export_date, lines, 'product_id', product_id, 0 FROM per
  UNION ALL SELECT export_date, lines, 'sales_factor', sales_factor, 0 FROM per)
"""

PENDING_EXPORTS_SQL = STAGED_LINES_SQL + """
, marks AS (
  SELECT job, MAX(committed_through) FILTER (WHERE status = 'succeeded') AS mark FROM load_log GROUP BY job
), per AS (
  SELECT export_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE export_date - transaction_date > 1) AS late_lines
  FROM staged GROUP BY export_date
)
SELECT job, export_date, lines, late_lines FROM marks JOIN per ON mark IS NULL OR export_date > mark
"""

PARTITIONED_PURCHASE_ARCHIVE_SQL = STAGED_LINES_SQL + """
SELECT strftime(transaction_date, '%Y-%m') AS year_month, COUNT(*) AS lines, SUM(total_amount) AS total_amount
FROM valid GROUP BY 1
"""

TEXT_VARIANT_REPORT_SQL = STAGED_LINES_SQL + """
, v AS (
  SELECT 'city' AS column_name, city AS raw_value FROM staged WHERE city IS NOT NULL
  UNION ALL SELECT 'payment_method', payment_method FROM staged WHERE payment_method IS NOT NULL
  UNION ALL SELECT 'shipping_method', shipping_method FROM staged WHERE shipping_method IS NOT NULL
  UNION ALL SELECT 'coupon_code', coupon_code FROM staged WHERE coupon_code IS NOT NULL
), c AS (
  SELECT column_name, raw_value,
         upper(regexp_replace(replace(raw_value, chr(160), ' '), '^\\s+|\\s+$', '', 'g')) AS normalized,
         COUNT(*) AS lines
  FROM v GROUP BY ALL
)
SELECT column_name, raw_value, normalized, lines,
       COUNT(*) OVER (PARTITION BY column_name, normalized) AS variants
FROM c
"""
