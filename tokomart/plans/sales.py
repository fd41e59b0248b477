"""Sales analytics over current purchases.

Sums and means skip null amounts, and a missing text value forms its own
null group.  Grouped results are small (cities, carriers, payment methods,
months, days), so windows over them are cheap; the per-purchase work is
always a partial (map-side) aggregation first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.functions import NO_COUPON, delivery_category, delivery_days, is_blank, magnitude_bucket, month_index
from tokomart.operators.lookup import join_small
from tokomart.operators.ordered import exact_quantiles
from tokomart.operators.trend import trend_coefficients
from tokomart.plans.current import read_current
from tokomart.session import checkpoint_root
from tokomart.plans.staging import STAGED_LINES_SQL


def _ym(idx) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def _year_month(d: str = "transaction_date") -> F.Column:
    return F.date_format(F.col(d), "yyyy-MM")


def monthly_city_totals(cur: DataFrame) -> DataFrame:
    """Purchases and amount per city and month index (``m``)."""
    return cur.groupBy("city", month_index("transaction_date").alias("m")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total_amount").alias("total_amount")
    )


def monthly_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and sales amount per city and month."""
    totals = monthly_city_totals(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount", "city"]))
    return totals.select("city", _ym(F.col("m")).alias("year_month"), "purchases", "total_amount")


def mom_growth(cur: DataFrame) -> DataFrame:
    totals = monthly_city_totals(cur)
    prev = totals.select(F.col("city").alias("_c"), (F.col("m") + 1).alias("_m"), F.col("total_amount").alias("previous_amount"))
    joined = totals.join(prev, totals["city"].eqNullSafe(prev["_c"]) & (totals["m"] == prev["_m"]), "left")
    growth = F.when(
        F.col("previous_amount").isNotNull() & (F.col("previous_amount") != 0),
        (F.col("total_amount") - F.col("previous_amount")) / F.col("previous_amount"),
    )
    return joined.select(
        "city", _ym(F.col("m")).alias("year_month"), "total_amount", "previous_amount", growth.alias("growth")
    )


def month_over_month_growth_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of each city's sales."""
    return mom_growth(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount", "city"]))


def forecast(cur: DataFrame, horizon: int = 3) -> DataFrame:
    """Per-city least-squares trend and the ``horizon`` months after the data ends."""
    totals = monthly_city_totals(cur).where(F.col("city").isNotNull() & F.col("total_amount").isNotNull())
    fit = trend_coefficients(totals, "total_amount", "m", by=["city"]).where(F.col("months") >= 2)
    last_m = cur.agg(F.max(month_index("transaction_date"))).scalar()
    ahead = fit.select("city", "slope", "intercept", F.explode(F.sequence(last_m + 1, last_m + horizon)).alias("m"))
    return ahead.select(
        "city",
        _ym(F.col("m")).alias("year_month"),
        "slope",
        (F.col("intercept") + F.col("slope") * (F.col("m").cast("double") / 12.0)).alias("predicted"),
    )


def city_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city linear sales trend with a three-month forecast."""
    return forecast(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount", "city"]))


def backtest(cur: DataFrame, horizon: int = 3, earlier: int = 5) -> DataFrame:
    """Errors of each city's trend line on the months after it, and of repeating the last month.

    Every month with at least ``earlier`` months before it is an origin: the
    line is fitted to the totals up to it and predicts the next ``horizon``
    months.  Windows run over the monthly totals, never over purchases.
    """
    totals = monthly_city_totals(cur).where(F.col("city").isNotNull() & F.col("total_amount").isNotNull())
    by_month = Window.partitionBy("city").orderBy("m")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slope = F.regr_slope("total_amount", "m").over(so_far)
    ahead = F.array(
        *[
            F.struct(F.lit(h).alias("horizon"), F.max("total_amount").over(by_month.rangeBetween(h, h)).alias("actual"))
            for h in range(1, horizon + 1)
        ]
    )
    origins = totals.select(
        "city",
        "m",
        "total_amount",
        F.count(F.lit(1)).over(so_far).alias("_months"),
        slope.alias("_slope"),
        F.avg("total_amount").over(so_far).alias("_mean"),
        F.avg("m").over(so_far).alias("_middle"),
        ahead.alias("_ahead"),
    ).where(F.col("_months") > earlier)
    tried = origins.select("*", F.inline("_ahead")).where(F.col("actual").isNotNull())
    predicted = F.col("_mean") + F.col("_slope") * (F.col("m") + F.col("horizon") - F.col("_middle"))
    return tried.groupBy("city", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(predicted - F.col("actual"))).alias("trend_error"),
        F.avg(F.abs(F.col("total_amount") - F.col("actual"))).alias("repeat_error"),
    )


def sales_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each city's sales forecast was off on months it had not seen."""
    return backtest(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount", "city"]))


def city_shares(cur: DataFrame) -> DataFrame:
    per = cur.groupBy("city").agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc("total_amount"), F.asc_nulls_last("city"))
    return per.select(
        "city",
        "total_amount",
        F.try_divide("total_amount", F.sum("total_amount").over(everything)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def city_share_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's total, share of all sales and rank."""
    return city_shares(read_current(spark, data_dir, ["transaction_id", "total_amount", "city"]))


def rollup_city_payment(cur: DataFrame) -> DataFrame:
    """Totals per (city, payment method), per city, and overall.

    One pass with ``rollup`` gives the two lower levels; the grand total is
    summed from the (small, checkpointed) city level, so it also appears,
    with zero purchases, when there are no purchases at all.
    """
    checkpoint_root(cur.sparkSession)
    rolled = (
        cur.rollup("city", "payment_method")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_amount").alias("total_amount"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .checkpoint(eager=True)
    )
    level = F.when(F.col("_g") == 0, "city_payment").otherwise("city")
    lower = rolled.select(level.alias("level"), "city", "payment_method", "purchases", "total_amount")
    total = rolled.where(F.col("_g") == 1).agg(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("payment_method"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.sum("total_amount").alias("total_amount"),
    )
    return lower.unionByName(total)


def sales_rollup_city_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rolled up from city and payment method to city to grand total."""
    return rollup_city_payment(read_current(spark, data_dir, ["transaction_id", "total_amount", "city", "payment_method"]))


def mix(cur: DataFrame, outer: str, inner, inner_name: str) -> DataFrame:
    counts = cur.groupBy(F.col(outer), inner.alias(inner_name)).agg(F.count(F.lit(1)).alias("purchases"))
    return counts.withColumn("share", F.col("purchases") / F.sum("purchases").over(Window.partitionBy(outer)))


def payment_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment method in each city's purchases."""
    cur = read_current(spark, data_dir, ["transaction_id", "city", "payment_method"])
    return mix(cur, "city", F.col("payment_method"), "payment_method")


def delivery_category_mix_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of delivery speed categories within each carrier."""
    cur = read_current(spark, data_dir, ["transaction_id", "shipping_method", "delivery_time"])
    return mix(cur, "shipping_method", delivery_category("delivery_time"), "delivery_category")


def carrier_city_days(cur: DataFrame) -> DataFrame:
    days = delivery_days("delivery_time")
    return cur.groupBy("shipping_method", "city").agg(
        F.count(F.lit(1)).alias("purchases"), F.count(days).alias("days_known"), F.avg(days).alias("avg_days")
    )


def carrier_city_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days per carrier and city."""
    return carrier_city_days(read_current(spark, data_dir, ["transaction_id", "shipping_method", "city", "delivery_time"]))


def coupon_effect(cur: DataFrame) -> DataFrame:
    per = cur.groupBy(F.coalesce(F.col("coupon_code"), F.lit(NO_COUPON)).alias("coupon_code")).agg(
        F.count(F.lit(1)).alias("purchases"), F.avg("total_amount").alias("avg_amount")
    )
    base = F.max(F.when(F.col("coupon_code") == NO_COUPON, F.col("avg_amount"))).over(Window.partitionBy())
    ratio = F.when(base.isNotNull() & (base != 0), F.col("avg_amount") / base)
    return per.select("coupon_code", "purchases", "avg_amount", ratio.alias("ratio_to_no_coupon"))


def coupon_effect_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and mean amount per coupon code against no coupon."""
    return coupon_effect(read_current(spark, data_dir, ["transaction_id", "coupon_code", "total_amount"]))


def coupon_months(cur: DataFrame) -> DataFrame:
    code = F.col("coupon_code")
    used = code.isNotNull() & ~is_blank(code)
    per = cur.groupBy(_year_month().alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(used).alias("with_coupon")
    )
    return per.withColumn("share", F.col("with_coupon") / F.col("purchases"))


def coupon_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and share of purchases that used a coupon."""
    return coupon_months(read_current(spark, data_dir, ["transaction_id", "transaction_date", "coupon_code"]))


def customers_per_month(cur: DataFrame) -> DataFrame:
    return cur.groupBy(_year_month().alias("year_month")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("purchases")
    )


def distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buying customers per month."""
    return customers_per_month(read_current(spark, data_dir, ["transaction_id", "transaction_date", "customer_id"]))


def approx_customers_per_month(cur: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per month (relative standard deviation ``rsd``)."""
    return cur.groupBy(_year_month().alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month, in bounded memory."""
    return approx_customers_per_month(read_current(spark, data_dir, ["transaction_id", "transaction_date", "customer_id"]))


def approx_quantiles(cur: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based p50, p90 and p99 per city; rank error at most n / ``accuracy``."""
    amount = F.col("total_amount")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    per = cur.where(amount.isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("purchases"), q.alias("q"))
    return per.select("city", "purchases", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_amount_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per city."""
    return approx_quantiles(read_current(spark, data_dir, ["transaction_id", "total_amount", "city"]))


def payment_quartiles(cur: DataFrame, num_partitions: int | None = None) -> DataFrame:
    q = exact_quantiles(cur, ["payment_method"], "total_amount", {"q1": 0.25, "median": 0.5, "q3": 0.75}, num_partitions)
    return q.select("payment_method", F.col("n").alias("purchases"), "q1", "median", "q3")


def median_amount_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and quartiles of the amount per payment method."""
    return payment_quartiles(read_current(spark, data_dir, ["transaction_id", "total_amount", "payment_method"]))


def histogram(cur: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    return (
        cur.where(amount.isNotNull())
        .groupBy("payment_method", magnitude_bucket(amount).alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(amount).alias("total_amount"))
    )


def amount_histogram_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase amounts by order of magnitude, per payment method."""
    return histogram(read_current(spark, data_dir, ["transaction_id", "total_amount", "payment_method"]))


def anomalies(cur: DataFrame, threshold: float = 10.0, num_partitions: int | None = None) -> DataFrame:
    """Purchases whose robust z-score ``(amount - median) / MAD`` exceeds ``threshold`` in size."""
    checkpoint_root(cur.sparkSession)
    rows = cur.where(F.col("total_amount").isNotNull()).select("transaction_id", "city", "total_amount")
    # The rows feed two quantile passes and two joins: materialize them once.
    rows = rows.checkpoint(eager=True)
    med = exact_quantiles(rows, ["city"], "total_amount", {"m": 0.5}, num_partitions).select("city", "m")
    dev = join_small(rows, med, ["city"]).withColumn("dev", F.abs(F.col("total_amount") - F.col("m")))
    mad = exact_quantiles(dev, ["city"], "dev", {"mad": 0.5}, num_partitions).select("city", "mad")
    scored = join_small(dev, mad, ["city"])
    score = F.when(F.col("mad") != 0, (F.col("total_amount") - F.col("m")) / F.col("mad"))
    return (
        scored.withColumn("score", score)
        .where(F.col("score").isNotNull() & (F.abs("score") > threshold))
        .select("transaction_id", "city", "total_amount", F.col("m").alias("median_amount"), "score")
    )


def amount_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with an extreme amount for their city (median / MAD score)."""
    return anomalies(read_current(spark, data_dir, ["transaction_id", "total_amount", "city"]))


def top_customers(cur: DataFrame, k: int = 100) -> DataFrame:
    per = cur.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"), F.count(F.lit(1)).alias("purchases")
    )
    top = per.orderBy(F.desc("total_amount"), F.asc("customer_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total_amount"), F.asc("customer_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id", "total_amount", "purchases")


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the largest total spend."""
    return top_customers(read_current(spark, data_dir, ["transaction_id", "customer_id", "total_amount"]))


def top_products(cur: DataFrame, k: int = 3) -> DataFrame:
    per = cur.where(F.col("product_id").isNotNull()).groupBy("city", "product_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("purchases")
    )
    w = Window.partitionBy("city").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "purchases")


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products per city by revenue."""
    return top_products(read_current(spark, data_dir, ["transaction_id", "city", "product_id", "total_amount"]))


def daily_totals(cur: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return cur.groupBy(*by, F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount")
    )


def calendar(cur: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date, with zeros on quiet days."""
    daily = daily_totals(cur)
    span = cur.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(daily, "day", "left")
    return out.select(
        "day",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases and sales over a gap-free calendar."""
    return calendar(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount"]))


def weekday_profile(cur: DataFrame) -> DataFrame:
    days = calendar(cur)
    return days.groupBy((F.weekday("day") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_amount").alias("avg_daily_amount"),
        F.avg("purchases").alias("avg_daily_purchases"),
    ).select(F.col("weekday").cast("int").alias("weekday"), "days", "avg_daily_amount", "avg_daily_purchases")


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sales per ISO weekday, quiet days included."""
    return weekday_profile(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount"]))


def rolling_city(cur: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sales per city over each city's gap-free calendar."""
    daily = daily_totals(cur, ["city"]).select("city", "day", F.col("total_amount").alias("day_amount"))
    spans = daily.groupBy("city").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = spans.select("city", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = grid.join(
        daily.withColumnRenamed("city", "_c").withColumnRenamed("day", "_d"),
        grid["city"].eqNullSafe(F.col("_c")) & (grid["day"] == F.col("_d")),
        "left",
    ).select("city", "day", F.coalesce("day_amount", F.lit(0.0)).alias("day_amount"))
    w = Window.partitionBy("city").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn("rolling_7d", F.sum("day_amount").over(w))


def rolling_7day_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day sales per city and day, quiet days as zero."""
    return rolling_city(read_current(spark, data_dir, ["transaction_id", "transaction_date", "total_amount", "city"]))


# DuckDB statements over a ``purchases`` view.
_YM = "strftime(transaction_date, '%Y-%m')"

MONTHLY_SALES_BY_CITY_SQL = STAGED_LINES_SQL + f"""
SELECT city, {_YM} AS year_month, COUNT(*) AS purchases, SUM(total_amount) AS total_amount FROM cur GROUP BY ALL
"""

MONTH_OVER_MONTH_GROWTH_BY_CITY_SQL = STAGED_LINES_SQL + """
, t AS (SELECT city, year(transaction_date) * 12 + month(transaction_date) - 1 AS m, SUM(total_amount) AS total_amount
        FROM cur GROUP BY ALL)
SELECT a.city, printf('%04d-%02d', a.m // 12, a.m % 12 + 1) AS year_month, a.total_amount,
       b.total_amount AS previous_amount,
       CASE WHEN b.total_amount IS NOT NULL AND b.total_amount <> 0
            THEN (a.total_amount - b.total_amount) / b.total_amount END AS growth
FROM t a LEFT JOIN t b ON a.city IS NOT DISTINCT FROM b.city AND b.m = a.m - 1
"""

CITY_SALES_FORECAST_SQL = STAGED_LINES_SQL + """
, t AS (SELECT city, year(transaction_date) * 12 + month(transaction_date) - 1 AS m, SUM(total_amount) AS y
        FROM cur GROUP BY ALL)
, f AS (SELECT city, regr_slope(y, m) AS s, AVG(y) AS my, AVG(m) AS mm, COUNT(*) AS n FROM t
        WHERE city IS NOT NULL AND y IS NOT NULL GROUP BY city HAVING COUNT(*) >= 2)
, last AS (SELECT MAX(year(transaction_date) * 12 + month(transaction_date) - 1) AS lm FROM cur)
, h AS (SELECT lm + i AS m FROM last, range(1, 4) r(i))
SELECT city, printf('%04d-%02d', h.m // 12, h.m % 12 + 1) AS year_month, s * 12 AS slope,
       my + s * (h.m - mm) AS predicted
FROM f, h
"""

SALES_FORECAST_BACKTEST_SQL = STAGED_LINES_SQL + """
, t AS (SELECT city, year(transaction_date) * 12 + month(transaction_date) - 1 AS m, SUM(total_amount) AS y
        FROM cur WHERE city IS NOT NULL GROUP BY ALL HAVING SUM(total_amount) IS NOT NULL)
, f AS (SELECT o.city, o.m, o.y, regr_slope(p.y, p.m) AS s, AVG(p.y) AS my, AVG(p.m) AS mm
        FROM t o JOIN t p ON o.city = p.city AND p.m <= o.m GROUP BY ALL HAVING COUNT(*) >= 6)
SELECT f.city, CAST(a.m - f.m AS INTEGER) AS horizon, COUNT(*) AS forecasts,
       AVG(abs(my + s * (a.m - mm) - a.y)) AS trend_error, AVG(abs(f.y - a.y)) AS repeat_error
FROM f JOIN t a ON f.city = a.city AND a.m BETWEEN f.m + 1 AND f.m + 3 GROUP BY ALL
"""

CITY_SHARE_OF_SALES_SQL = STAGED_LINES_SQL + """
, t AS (SELECT city, COALESCE(SUM(total_amount), 0) AS total_amount FROM cur GROUP BY city)
SELECT city, total_amount, total_amount / SUM(total_amount) OVER () AS share,
       CAST(row_number() OVER (ORDER BY total_amount DESC, city ASC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

SALES_ROLLUP_CITY_PAYMENT_SQL = STAGED_LINES_SQL + """
SELECT CASE grouping(city, payment_method) WHEN 0 THEN 'city_payment' WHEN 1 THEN 'city' ELSE 'total' END AS level,
       city, payment_method, COUNT(*) AS purchases, SUM(total_amount) AS total_amount
FROM cur GROUP BY ROLLUP (city, payment_method)
"""

PAYMENT_MIX_BY_CITY_SQL = STAGED_LINES_SQL + """
SELECT city, payment_method, COUNT(*) AS purchases,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY city) AS share
FROM cur GROUP BY 1, 2
"""

CARRIER_CITY_DELIVERY_DAYS_SQL = STAGED_LINES_SQL + """
, d AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(delivery_time, '([0-9]+)', 1), '') AS DOUBLE) AS days FROM cur)
SELECT shipping_method, city, COUNT(*) AS purchases, COUNT(days) AS days_known, AVG(days) AS avg_days
FROM d GROUP BY ALL
"""

COUPON_EFFECT_BY_CODE_SQL = STAGED_LINES_SQL + """
, t AS (SELECT COALESCE(coupon_code, 'NO_COUPON') AS coupon_code, COUNT(*) AS purchases, AVG(total_amount) AS avg_amount
        FROM cur GROUP BY 1)
SELECT coupon_code, purchases, avg_amount,
       avg_amount / NULLIF((SELECT avg_amount FROM t WHERE coupon_code = 'NO_COUPON'), 0) AS ratio_to_no_coupon
FROM t
"""

COUPON_USAGE_BY_MONTH_SQL = STAGED_LINES_SQL + f"""
SELECT {_YM} AS year_month, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE coupon_code IS NOT NULL AND NOT regexp_full_match(coupon_code, '[\\s' || chr(160) || ']*'))
         AS with_coupon,
       with_coupon / purchases AS share
FROM cur GROUP BY 1
"""

DISTINCT_CUSTOMERS_PER_MONTH_SQL = STAGED_LINES_SQL + f"""
SELECT {_YM} AS year_month, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS purchases FROM cur GROUP BY 1
"""

MEDIAN_AMOUNT_BY_PAYMENT_METHOD_SQL = STAGED_LINES_SQL + """
SELECT payment_method, COUNT(total_amount) AS purchases,
       quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.5) AS median,
       quantile_cont(total_amount, 0.75) AS q3
FROM cur WHERE total_amount IS NOT NULL GROUP BY payment_method
"""

AMOUNT_HISTOGRAM_BY_PAYMENT_SQL = STAGED_LINES_SQL + """
SELECT payment_method,
       CASE WHEN total_amount < 1 THEN 0.0 ELSE
         CAST(10 ** (length(CAST(CAST(floor(total_amount) AS HUGEINT) AS VARCHAR)) - 1) AS DOUBLE) END AS bucket_low,
       COUNT(*) AS purchases, SUM(total_amount) AS total_amount
FROM cur WHERE total_amount IS NOT NULL GROUP BY ALL
"""

AMOUNT_ANOMALY_FLAGS_SQL = STAGED_LINES_SQL + """
, a AS (SELECT transaction_id, city, total_amount FROM cur WHERE total_amount IS NOT NULL)
, m AS (SELECT city, median(total_amount) AS m FROM a GROUP BY city)
, d AS (SELECT a.*, m.m, abs(a.total_amount - m.m) AS dev FROM a JOIN m ON a.city IS NOT DISTINCT FROM m.city)
, mad AS (SELECT city, median(dev) AS mad FROM d GROUP BY city)
, s AS (SELECT d.transaction_id, d.city, d.total_amount, d.m AS median_amount,
               CASE WHEN mad.mad <> 0 THEN (d.total_amount - d.m) / mad.mad END AS score
        FROM d JOIN mad ON d.city IS NOT DISTINCT FROM mad.city)
SELECT * FROM s WHERE score IS NOT NULL AND abs(score) > 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = STAGED_LINES_SQL + """
, t AS (SELECT customer_id, COALESCE(SUM(total_amount), 0) AS total_amount, COUNT(*) AS purchases FROM cur
        WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank, customer_id,
       total_amount, purchases
FROM t ORDER BY total_amount DESC, customer_id LIMIT 100
"""

TOP_PRODUCTS_PER_CITY_SQL = STAGED_LINES_SQL + """
, t AS (SELECT city, product_id, COALESCE(SUM(total_amount), 0) AS revenue, COUNT(*) AS purchases FROM cur
        WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT city, CAST(r AS INTEGER) AS rank, product_id, revenue, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_id) AS r FROM t) WHERE r <= 3
"""

_CALENDAR_SQL = """
, dly AS (SELECT transaction_date AS day, COUNT(*) AS purchases, COALESCE(SUM(total_amount), 0) AS total_amount
          FROM cur GROUP BY 1)
, cal AS (SELECT CAST(unnest(generate_series(MIN(transaction_date), MAX(transaction_date), INTERVAL 1 DAY)) AS DATE)
                 AS day FROM cur)
, full_cal AS (SELECT cal.day, COALESCE(purchases, 0) AS purchases, COALESCE(total_amount, 0.0) AS total_amount
               FROM cal LEFT JOIN dly USING (day))
"""

DAILY_SALES_CALENDAR_SQL = STAGED_LINES_SQL + _CALENDAR_SQL + "SELECT * FROM full_cal"

WEEKDAY_SALES_PROFILE_SQL = STAGED_LINES_SQL + _CALENDAR_SQL + """
SELECT CAST(isodow(day) AS INTEGER) AS weekday, COUNT(*) AS days, AVG(total_amount) AS avg_daily_amount,
       AVG(purchases) AS avg_daily_purchases
FROM full_cal GROUP BY 1
"""

ROLLING_7DAY_SALES_BY_CITY_SQL = STAGED_LINES_SQL + """
, dly AS (SELECT city, transaction_date AS day, COALESCE(SUM(total_amount), 0) AS amt FROM cur GROUP BY ALL)
, span AS (SELECT city, MIN(day) AS lo, MAX(day) AS hi FROM dly GROUP BY city)
, grid AS (SELECT city, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
, f AS (SELECT g.city, g.day, COALESCE(d.amt, 0.0) AS day_amount FROM grid g
        LEFT JOIN dly d ON g.city IS NOT DISTINCT FROM d.city AND g.day = d.day)
SELECT city, day, day_amount,
       SUM(day_amount) OVER (PARTITION BY city ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d
FROM f
"""

DELIVERY_CATEGORY_MIX_BY_CARRIER_SQL = STAGED_LINES_SQL + """
, c AS (SELECT shipping_method, CASE WHEN delivery_time IS NULL THEN 'Tidak Diketahui'
  WHEN contains(lower(delivery_time), '1') THEN 'Cepat'
  WHEN contains(lower(delivery_time), '2') OR contains(lower(delivery_time), '3') THEN 'Sedang'
  WHEN contains(lower(delivery_time), '4') OR contains(lower(delivery_time), '5')
    OR contains(lower(delivery_time), 'minggu') THEN 'Lambat'
  ELSE 'Tidak Diketahui' END AS delivery_category FROM cur)
SELECT shipping_method, delivery_category, COUNT(*) AS purchases,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY shipping_method) AS share
FROM c GROUP BY 1, 2
"""
