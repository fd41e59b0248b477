"""Every query runs on empty tables and returns no rows (or its fixed rows)."""

import pytest

from tokomart.plans import checks, current, marts, products, sales, staging, store, store_reports
from tokomart.plans.runlog import LOG_SCHEMA
from tokomart.schema import EXPORT_SCHEMA

RECORDS_SCHEMA = (
    "id bigint, transaction_id bigint, customer_id bigint, transaction_date date, total_amount double, "
    "payment_method string, shipping_method string, delivery_time string, coupon_code string, city string, "
    "product_id bigint, sales_factor double"
)
KEYS_SCHEMA = "entry_id bigint, dimension string, value string, surrogate_key bigint, first_seen date, retired_on date"

QUERIES = [
    store_reports.monthly_sales, store_reports.monthly_sales_trend, store_reports.sales_by_city,
    store_reports.avg_amount_by_payment_method, store_reports.avg_delivery_days_by_carrier,
    store_reports.delivery_time_distribution, store_reports.purchase_listing,
    staging.stage_purchases, staging.purchases_quarantine, staging.purchases_preview, staging.data_quality_profile,
    staging.late_arrivals, staging.redelivered_lines, staging.transaction_corrections, staging.text_variant_report,
    staging.partitioned_purchase_archive,
    marts.dim_date, marts.dim_city, marts.sales_mart, marts.payment_mart, marts.shipping_mart,
    store.records_refresh, store.merge_into_records, current.latest_purchase_version,
    
    
    
    sales.monthly_sales_by_city, sales.month_over_month_growth_by_city, sales.city_sales_forecast,
    sales.city_share_of_sales, sales.payment_mix_by_city, sales.carrier_city_delivery_days,
    sales.coupon_effect_by_code, sales.coupon_usage_by_month, sales.distinct_customers_per_month,
    sales.approx_distinct_customers_per_month, sales.approx_amount_quantiles_by_city,
    sales.median_amount_by_payment_method, sales.amount_histogram_by_payment, sales.amount_anomaly_flags,
    sales.top_customers_by_spend, sales.top_products_per_city, sales.daily_sales_calendar,
    sales.weekday_sales_profile, sales.rolling_7day_sales_by_city,
    products.product_pairs_same_day, products.product_association_rules, products.frequent_product_sets,
    products.frequent_customers_approx,
    checks.records_vs_export_reconciliation, checks.delivery_category_counts, checks.unknown_dimension_values,
    
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], EXPORT_SCHEMA).write.parquet(f"{folder}/purchases.parquet")
    spark.createDataFrame([], RECORDS_SCHEMA).write.parquet(f"{folder}/purchase_records.parquet")
    spark.createDataFrame([], KEYS_SCHEMA).write.parquet(f"{folder}/dimension_keys.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{folder}/load_log.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_fixed_rows_on_empty_tables(spark, empty_dir):
    assert [tuple(r) for r in store_reports.coupon_usage(spark, empty_dir).collect()] == [
        ("Menggunakan Kupon", 0),
        ("Tidak Menggunakan Kupon", 0),
    ]
    fit = store_reports.sales_trend_fit(spark, empty_dir).first()
    assert (fit["slope"], fit["intercept"], fit["months"]) == (None, None, 0)
    assert sales.sales_rollup_city_payment(spark, empty_dir).count() == 1
    assert all(r["ok"] for r in checks.mart_reconciliation(spark, empty_dir).collect())
