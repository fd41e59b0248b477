"""Physical plans keep the properties the jobs rely on at scale."""

from tokomart.operators.lines import distinct_lines, staged_lines, type_lines, valid_lines
from tokomart.operators.versions import current_purchases
from tokomart.plans import marts, sales, store
from tokomart.sources.export import read_export
from tokomart.sources.records import read_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_report_reads_only_its_columns(spark, small_dir):
    text = plan(sales.monthly_sales_by_city(spark, small_dir))
    schema = text[text.index("ReadSchema") :].split("\n")[0]
    assert "payment_method" not in schema and "delivery_time" not in schema and "sales_factor" not in schema


def test_current_purchases_shuffle_once(spark, small_dir):
    text = plan(current_purchases(read_export(spark, small_dir), ["transaction_id", "city"]))
    assert text.count("Exchange hashpartitioning") == 1
    assert "transaction_id" in text[text.index("Exchange hashpartitioning") :].split("\n")[0]
    assert text.count("Sort [") == 1


def test_lines_are_shuffled_before_copies_are_dropped(spark, small_dir):
    text = plan(staged_lines(read_export(spark, small_dir)))
    assert text.count("Exchange") == 1
    assert "Aggregate" not in text[text.index("Exchange") :]


def test_lines_in_order_are_shuffled_once(spark, small_dir):
    assert plan(distinct_lines(read_export(spark, small_dir), in_order=True)).count("Exchange") == 1


def test_merge_looks_up_newest_lines_once(spark, small_dir):
    merged = store.merged_records(read_records(spark, small_dir), type_lines(read_export(spark, small_dir)))
    assert plan(merged).count("max_by(") == plan(current_purchases(read_export(spark, small_dir))).count("max_by(")


def test_fact_lookups_are_broadcast(spark, small_dir):
    valid = valid_lines(staged_lines(read_export(spark, small_dir)))
    fact = marts.fact_shipping(
        valid,
        marts.DIMENSION_BUILDERS["dim_city"](valid),
        marts.DIMENSION_BUILDERS["dim_shipping_method"](valid),
        marts.DIMENSION_BUILDERS["dim_delivery_category"](valid),
    )
    logical = fact._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("strategy=broadcast") == 3
