"""The clean purchase star and the chart data.  Hand-written rows are made up for the tests."""

import datetime as dt
import os

import pytest

from tests.helpers import assert_same, duck
from tokomart.operators.versions import current_purchases
from tokomart.plans import charts, conformed
from tokomart.schema import EXPORT_SCHEMA
from tokomart.sources.publish import Publisher, read_published

DAY = dt.date(2024, 1, 6)


def purchase(i, city, coupon, payment="KasPay"):
    return (i, 5, "2024-01-05", 1.0, payment, "JNE", "2 days", coupon, city, 3, 1.0, DAY, i)


def test_spellings_share_a_member(spark, scratch):
    rows = [
        purchase(1, "kota baru", None),
        purchase(2, " Kota Baru ", "no_coupon"),
        purchase(3, "Kota Baru", "Hemat"),
        purchase(4, "Kota Baru", "HEMAT"),
        purchase(5, None, "-"),
    ]
    tables = conformed.publish_conformed_mart(spark, current_purchases(spark.createDataFrame(rows, EXPORT_SCHEMA)), scratch)
    assert [(r.city_id, r.coupon_id) for r in tables["fact_purchases"].orderBy("transaction_id").collect()] == [(1, 1), (1, 1), (1, 3), (1, 3), (5, 5)]
    assert sorted(map(tuple, tables["dim_city"].collect())) == [(1, "Kota Baru"), (5, None)]
    assert sorted(map(tuple, tables["dim_coupon_code"].collect())) == [(1, "NO_COUPON"), (3, "HEMAT"), (5, "-")]
    # a run that stops before its commit leaves the earlier tables
    Publisher(spark, scratch).write("dim_city", spark.range(1))
    assert read_published(spark, scratch, "dim_city").count() == 2


def test_empty_store_has_two_coupon_points(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/purchase_records.parquet").limit(0)
    assert [tuple(r) for r in charts.chart_points(records).collect()] == [
        ("coupon_ratio", 1, charts.WITH_COUPON, 0.0, None),
        ("coupon_ratio", 2, charts.WITHOUT_COUPON, 0.0, None),
    ]


@pytest.mark.parametrize(
    "query, sql",
    [(conformed.conformed_purchase_mart, conformed.CONFORMED_PURCHASE_MART_SQL), (charts.chart_data_refresh, charts.CHART_DATA_REFRESH_SQL)],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_queries_match_their_statements(spark, data_root, tables, query, sql):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    assert_same(query(spark, folder).toPandas(), duck(folder, sql))
