"""Consistency checks: record store against the export, the sales star
against its input, and dimension values against the published key registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions import delivery_category
from tokomart.operators.dimensions import coupon_value
from tokomart.operators.lines import export_order, staged_lines, valid_lines
from tokomart.plans.current import read_current
from tokomart.plans.marts import publish_mart
from tokomart.plans.staging import STAGED_LINES_SQL, write_staged
from tokomart.session import run_folder
from tokomart.sources.export import read_export, read_table
from tokomart.sources.records import read_records


def record_status(records: DataFrame, cur: DataFrame) -> DataFrame:
    """Per transaction: copies in the store, the current amount, and whether they agree.

    The store is reduced to one row per transaction first (copies and the
    range of their dates and amounts: all copies equal a value exactly when
    minimum and maximum both equal it), so the join is one-to-one.
    """
    stored = records.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("record_copies"),
        F.min("transaction_date").alias("d_lo"),
        F.max("transaction_date").alias("d_hi"),
        F.min("total_amount").alias("a_lo"),
        F.max("total_amount").alias("a_hi"),
        F.count_if(F.col("transaction_date").isNull() | F.col("total_amount").isNull()).alias("nulls"),
    )
    current = cur.select(
        "transaction_id", F.col("transaction_date").alias("c_date"), F.col("total_amount").alias("export_amount")
    )
    both = stored.join(current, "transaction_id", "full")
    same = (
        (F.col("nulls") == 0)
        & (F.col("d_lo") == F.col("c_date"))
        & (F.col("d_hi") == F.col("c_date"))
        & (F.col("a_lo") == F.col("export_amount"))
        & (F.col("a_hi") == F.col("export_amount"))
    )
    status = (
        F.when(F.col("record_copies").isNull(), "only_export")
        .when(F.col("c_date").isNull(), "only_records")
        .when(F.coalesce(same, F.lit(False)), "match")
        .otherwise("differs")
    )
    return both.select(
        "transaction_id",
        status.alias("status"),
        F.coalesce("record_copies", F.lit(0)).cast("bigint").alias("record_copies"),
        "export_amount",
    )


def records_vs_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record store against current purchases, per transaction."""
    cur = read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount"])
    return record_status(read_records(spark, data_dir), cur)


def _check(name: str, expected: Column, actual: Column, relative: float = 0.0) -> Column:
    exp, act = expected.cast("double"), actual.cast("double")
    if relative:
        ok = F.coalesce(
            F.abs(exp - act) <= F.lit(relative) * F.greatest(F.abs(exp), F.abs(act), F.lit(1e-300)),
            exp.isNull() & act.isNull(),
        )
    else:
        ok = F.coalesce(exp == act, F.lit(False))
    return F.struct(F.lit(name).alias("check"), exp.alias("expected"), act.alias("actual"), ok.alias("ok"))


# Per mart: (check name, dimension, key column) for every key lookup of its
# fact, and whether the fact carries the amount and the customer.
STAR_LOOKUPS = {
    "sales_mart": ([("city_keys", "dim_city", "city_id"), ("date_keys", "dim_date", "date_id")], True),
    "payment_mart": (
        [
            ("payment_method_keys", "dim_payment_method", "payment_method_id"),
            ("coupon_keys", "dim_coupon", "coupon_id"),
            ("date_keys", "dim_date", "date_id"),
        ],
        True,
    ),
    "shipping_mart": (
        [
            ("city_keys", "dim_city", "city_id"),
            ("shipping_method_keys", "dim_shipping_method", "shipping_method_id"),
            ("delivery_category_keys", "dim_delivery_category", "delivery_category_id"),
            ("date_keys", "dim_date", "date_id"),
        ],
        False,
    ),
}
FACTS = {"sales_mart": "fact_sales", "payment_mart": "fact_payment", "shipping_mart": "fact_shipping"}


def star_checks(valid: DataFrame, tables: dict[str, DataFrame], mart: str = "sales_mart") -> DataFrame:
    """Checks a published star against the valid lines it was built from.

    Rows must match lines, amounts must add up, and every fact key must
    find exactly one row of its dimension.  Each expected and actual figure
    is a scalar subquery over its table, so the checks are one small plan
    without joins between aggregates.
    """
    lookups, has_measures = STAR_LOOKUPS[mart]
    fact = tables[FACTS[mart]]
    lines = valid.agg(F.count(F.lit(1))).scalar()
    checks = [_check("fact_rows", lines, fact.agg(F.count(F.lit(1))).scalar())]
    if has_measures:
        checks.append(
            _check("fact_amount", valid.agg(F.sum("total_amount")).scalar(), fact.agg(F.sum("total_amount")).scalar(), 1e-9)
        )
    for name, dim, key in lookups:
        unique = tables[dim].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
        checks.append(_check(name, lines, fact.join(unique, key, "left_semi").agg(F.count(F.lit(1))).scalar()))
    if has_measures:
        checks.append(
            _check(
                "customers",
                valid.agg(F.count_distinct("customer_id")).scalar(),
                tables["dim_customer"].agg(F.count("customer_id")).scalar(),
            )
        )
    return fact.sparkSession.range(1).select(F.inline(F.array(*checks)))


def reconcile_mart(spark: SparkSession, data_dir: str, mart: str, root: str | None = None) -> DataFrame:
    """Builds one star from the export and checks it against the valid lines."""
    root = root or run_folder(spark, f"{mart}_reconciliation")
    staged = write_staged(spark, read_export(spark, data_dir), f"{root}/stage")
    tables = publish_mart(spark, mart, staged, f"{root}/{mart}")
    return star_checks(valid_lines(staged), tables, mart)


def mart_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds the sales star and checks rows, amounts and key lookups against the export."""
    return reconcile_mart(spark, data_dir, "sales_mart", root)


def payment_mart_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds the payment star and checks rows, amounts and key lookups against the export."""
    return reconcile_mart(spark, data_dir, "payment_mart", root)


def shipping_mart_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds the shipping star and checks rows and key lookups against the export."""
    return reconcile_mart(spark, data_dir, "shipping_mart", root)


def category_counts(staged: DataFrame) -> DataFrame:
    valid = valid_lines(staged)
    per = valid.groupBy(delivery_category("delivery_time").alias("delivery_category")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return per.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy()))


def delivery_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines per delivery speed category."""
    cols = ["transaction_date", "delivery_time"]
    return category_counts(staged_lines(read_export(spark, data_dir), columns=cols))


def dimension_values(valid: DataFrame) -> DataFrame:
    """Per registry dimension and value: lines, first export date and first line.

    ``valid`` are distinct valid lines.  The five dimensions are unpivoted
    into one long table and aggregated once; the partial aggregation keeps
    the shuffle to a few rows per value and task.
    """
    values = F.array(
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
        F.struct(F.lit("payment_method").alias("dimension"), F.col("payment_method").alias("value")),
        F.struct(F.lit("shipping_method").alias("dimension"), F.col("shipping_method").alias("value")),
        F.struct(F.lit("coupon_code").alias("dimension"), coupon_value().alias("value")),
        F.struct(F.lit("delivery_category").alias("dimension"), delivery_category("delivery_time").alias("value")),
    )
    long = valid.select("export_date", "line_no", F.inline(values))
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("export_date").alias("first_export"),
        F.min_by("line_no", export_order()).alias("first_line"),
    )


def _unmatched(values: DataFrame, registry: DataFrame) -> DataFrame:
    keys = registry.select(F.col("dimension").alias("_d"), F.col("value").alias("_v"))
    cond = (values["dimension"] == keys["_d"]) & values["value"].eqNullSafe(keys["_v"])
    return values.join(keys, cond, "left_anti")


def unknown_values(valid: DataFrame, registry: DataFrame) -> DataFrame:
    return _unmatched(dimension_values(valid), registry).select(
        "dimension", "value", "lines", "first_export", "first_line"
    )


DIMENSION_VALUE_COLUMNS = (
    "transaction_date", "export_date", "city", "payment_method", "shipping_method", "coupon_code", "delivery_time"
)


def unknown_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension values of the export that the key registry lacks."""
    valid = valid_lines(staged_lines(read_export(spark, data_dir), columns=DIMENSION_VALUE_COLUMNS))
    return unknown_values(valid, read_table(spark, data_dir, "dimension_keys"))


def stable_keys(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry keys stay; new values get keys above their dimension's largest, in export order."""
    kept = registry.select(
        "dimension",
        "value",
        "surrogate_key",
        F.lit(False).alias("is_new"),
        F.col("retired_on").isNotNull().alias("retired"),
    )
    top = registry.groupBy("dimension").agg(F.max("surrogate_key").alias("_top"))
    new = _unmatched(dimension_values(valid), registry).join(F.broadcast(top), "dimension", "left")
    order = Window.partitionBy("dimension").orderBy("first_export", "first_line")
    fresh = new.select(
        "dimension",
        "value",
        (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(order)).alias("surrogate_key"),
        F.lit(True).alias("is_new"),
        F.lit(False).alias("retired"),
    )
    return kept.unionByName(fresh)


def stable_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key registry extended with keys for new dimension values."""
    valid = valid_lines(staged_lines(read_export(spark, data_dir), columns=DIMENSION_VALUE_COLUMNS))
    return stable_keys(valid, read_table(spark, data_dir, "dimension_keys"))


# DuckDB statements over the input views.
RECORDS_VS_EXPORT_RECONCILIATION_SQL = STAGED_LINES_SQL + """
, r AS (SELECT transaction_id, COUNT(*) AS n, MIN(transaction_date) AS dlo, MAX(transaction_date) AS dhi,
               MIN(total_amount) AS alo, MAX(total_amount) AS ahi FROM purchase_records GROUP BY 1)
SELECT COALESCE(r.transaction_id, c.transaction_id) AS transaction_id,
  CASE WHEN r.transaction_id IS NULL THEN 'only_export' WHEN c.transaction_id IS NULL THEN 'only_records'
       WHEN r.dlo = c.transaction_date AND r.dhi = c.transaction_date AND r.alo = c.total_amount
            AND r.ahi = c.total_amount THEN 'match' ELSE 'differs' END AS status,
  COALESCE(r.n, 0) AS record_copies, c.total_amount AS export_amount
FROM r FULL JOIN cur c ON r.transaction_id = c.transaction_id
"""

DELIVERY_CATEGORY_COUNTS_SQL = STAGED_LINES_SQL + """
, c AS (SELECT CASE WHEN delivery_time IS NULL THEN 'Tidak Diketahui'
  WHEN contains(lower(delivery_time), '1') THEN 'Cepat'
  WHEN contains(lower(delivery_time), '2') OR contains(lower(delivery_time), '3') THEN 'Sedang'
  WHEN contains(lower(delivery_time), '4') OR contains(lower(delivery_time), '5')
    OR contains(lower(delivery_time), 'minggu') THEN 'Lambat'
  ELSE 'Tidak Diketahui' END AS delivery_category FROM valid)
SELECT delivery_category, COUNT(*) AS lines, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM c GROUP BY 1
"""

_VALUES_SQL = """
, lv AS (
  SELECT 'city' AS dimension, city AS value, export_date, line_no FROM valid
  UNION ALL SELECT 'payment_method', payment_method, export_date, line_no FROM valid
  UNION ALL SELECT 'shipping_method', shipping_method, export_date, line_no FROM valid
  UNION ALL SELECT 'coupon_code', COALESCE(coupon_code, 'NO_COUPON'), export_date, line_no FROM valid
  UNION ALL SELECT 'delivery_category', CASE WHEN delivery_time IS NULL THEN 'Tidak Diketahui'
    WHEN contains(lower(delivery_time), '1') THEN 'Cepat'
    WHEN contains(lower(delivery_time), '2') OR contains(lower(delivery_time), '3') THEN 'Sedang'
    WHEN contains(lower(delivery_time), '4') OR contains(lower(delivery_time), '5')
      OR contains(lower(delivery_time), 'minggu') THEN 'Lambat'
    ELSE 'Tidak Diketahui' END, export_date, line_no FROM valid
), vals AS (
  SELECT dimension, value, COUNT(*) AS lines, MIN(export_date) AS first_export,
         FIRST(line_no ORDER BY export_date, line_no) AS first_line FROM lv GROUP BY ALL
), unknown AS (
  SELECT * FROM vals v WHERE NOT EXISTS (
    SELECT 1 FROM dimension_keys k WHERE k.dimension = v.dimension AND k.value IS NOT DISTINCT FROM v.value)
)
"""

UNKNOWN_DIMENSION_VALUES_SQL = STAGED_LINES_SQL + _VALUES_SQL + "SELECT * FROM unknown"

STABLE_DIMENSION_KEYS_SQL = STAGED_LINES_SQL + _VALUES_SQL + """
SELECT dimension, value, surrogate_key, false AS is_new, retired_on IS NOT NULL AS retired FROM dimension_keys
UNION ALL
SELECT u.dimension, u.value,
       COALESCE((SELECT MAX(surrogate_key) FROM dimension_keys k WHERE k.dimension = u.dimension), 0)
         + row_number() OVER (PARTITION BY u.dimension ORDER BY first_export, first_line) AS surrogate_key,
       true, false
FROM unknown u
"""


def _reconciliation_sql(mart: str) -> str:
    lookups, has_measures = STAR_LOOKUPS[mart]
    rows = ["SELECT 'fact_rows' AS \"check\", CAST(COUNT(*) AS DOUBLE) AS expected, CAST(COUNT(*) AS DOUBLE) AS actual, "
            "true AS ok FROM valid"]
    if has_measures:
        rows.append("SELECT 'fact_amount', SUM(total_amount), SUM(total_amount), true FROM valid")
    rows += [f"SELECT '{name}', CAST(COUNT(*) AS DOUBLE), CAST(COUNT(*) AS DOUBLE), true FROM valid" for name, _, _ in lookups]
    if has_measures:
        rows.append(
            "SELECT 'customers', CAST(COUNT(DISTINCT customer_id) AS DOUBLE), "
            "CAST(COUNT(DISTINCT customer_id) AS DOUBLE), true FROM valid"
        )
    return STAGED_LINES_SQL + "\nUNION ALL\n".join(rows)


# DuckDB statements: what a correct build of each star reports.
MART_RECONCILIATION_SQL = _reconciliation_sql("sales_mart")
PAYMENT_MART_RECONCILIATION_SQL = _reconciliation_sql("payment_mart")
SHIPPING_MART_RECONCILIATION_SQL = _reconciliation_sql("shipping_mart")
