"""The eight-row worked example and the first-appearance key recipe.

All rows here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from tokomart.operators import dimensions as dims
from tokomart.operators.lines import staged_lines, valid_lines
from tokomart.plans import marts, store_reports
from tokomart.schema import EXPORT_SCHEMA, RECORD_COLUMNS

EXAMPLE = [
    (108, 1, "2024-11-05", 100.0, "DANA", "JNE", "1 day", "SALE20", "Jakarta", 12, 1.0),
    (103, 2, "2024-11-05", 200.0, "OVO", "JNE", "2-3 days", None, "Bandung", 3, 1.5),
    (101, 1, "2024-12-10", 50.25, "DANA", "Tiki", "5 days", "SALE20", "Jakarta", 12, 1.0),
    (107, 3, "2024-12-31", 349.75, "GoPay", "Tiki", "10 days", "DISCOUNT10", "Medan", 5, 0.5),
    (102, 2, "2025-01-01", 500.0, "OVO", "GoSend", "same day", None, "Bandung", 3, 1.0),
    (106, 4, "2025-01-15", 100.0, "GoPay", "JNE", "2-3 days", "GRATISONGKIR", "Jakarta", 5, 2.0),
    (105, 4, "2025-03-02", 300.0, "OVO", "Tiki", "Seminggu", None, "Surabaya", 10, 1.0),
    (104, 5, "2025-03-20", 400.0, "GoPay", "JNE", "7 days", "SALE20", "Medan", 12, 1.0),
]


def export_rows(spark, rows):
    """Rows as export lines of one file, in file order."""
    data = [r + (dt.date(2025, 4, 1), i + 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, EXPORT_SCHEMA)


def records(spark, blank_coupon=""):
    data = []
    for i, r in enumerate(EXAMPLE):
        d = dt.date.fromisoformat(r[2])
        coupon = r[7] if r[7] is not None else blank_coupon
        data.append((i + 1, r[0], r[1], d, r[3], r[4], r[5], r[6], coupon, r[8], r[9], r[10]))
    schema = "id bigint, transaction_id bigint, customer_id bigint, transaction_date date, total_amount double, " \
        "payment_method string, shipping_method string, delivery_time string, coupon_code string, city string, " \
        "product_id bigint, sales_factor double"
    return spark.createDataFrame(data, schema).select(*RECORD_COLUMNS)


def test_fact_keys(spark):
    valid = valid_lines(staged_lines(export_rows(spark, EXAMPLE)))
    d = {name: build(valid) for name, build in marts.DIMENSION_BUILDERS.items()}
    sales = marts.fact_sales(valid, d["dim_city"]).select("transaction_id", "date_id", "city_id")
    pay = marts.fact_payment(valid, d["dim_payment_method"], d["dim_coupon"]).select(
        "transaction_id", "payment_method_id", "coupon_id"
    )
    ship = marts.fact_shipping(valid, d["dim_city"], d["dim_shipping_method"], d["dim_delivery_category"]).select(
        "transaction_id", "shipping_method_id", "delivery_category_id"
    )
    got = {r[0]: tuple(r[1:]) for r in sales.join(pay, "transaction_id").join(ship, "transaction_id").collect()}
    assert got == {
        108: (20241105, 1, 1, 1, 1, 1),
        103: (20241105, 2, 2, 2, 1, 2),
        101: (20241210, 1, 1, 1, 3, 3),
        107: (20241231, 4, 4, 4, 3, 1),
        102: (20250101, 2, 2, 2, 5, 5),
        106: (20250115, 1, 4, 6, 1, 2),
        105: (20250302, 7, 2, 2, 3, 3),
        104: (20250320, 4, 4, 1, 1, 5),
    }
    assert (d["dim_date"].count(), d["dim_customer"].count(), d["dim_product"].count()) == (7, 5, 4)


def test_reports(spark):
    r = records(spark)
    assert [tuple(x) for x in store_reports.monthly_totals(r).collect()] == [
        (2024, 11, 300.0),
        (2024, 12, 400.0),
        (2025, 1, 600.0),
        (2025, 3, 700.0),
    ]
    assert [tuple(x) for x in store_reports.city_totals(r).collect()] == [
        ("Bandung", 700.0),
        ("Jakarta", 250.25),
        ("Medan", 749.75),
        ("Surabaya", 300.0),
    ]
    assert [tuple(x) for x in store_reports.payment_averages(r).collect()] == [
        ("DANA", 75.12),
        ("GoPay", 283.25),
        ("OVO", 333.33),
    ]
    assert [tuple(x) for x in store_reports.carrier_day_averages(r).collect()] == [
        ("GoSend", None),
        ("JNE", 3.0),
        ("Tiki", 7.5),
    ]
    assert [tuple(x) for x in store_reports.delivery_text_counts(r).collect()] == [
        ("1 day", 1),
        ("10 days", 1),
        ("2-3 days", 2),
        ("5 days", 1),
        ("7 days", 1),
        ("Seminggu", 1),
        ("same day", 1),
    ]
    assert [tuple(x) for x in store_reports.coupon_counts(r).collect()] == [
        ("Menggunakan Kupon", 5),
        ("Tidak Menggunakan Kupon", 3),
    ]
    assert [x[1] for x in store_reports.coupon_counts(r, blank_is_missing=False).collect()] == [8, 0]


def test_trend(spark):
    r = records(spark)
    fit = store_reports.trend_fit(r).first()
    assert round(fit["slope"], 2) == 1234.29 and round(fit["intercept"], 2) == -2498902.86 and fit["months"] == 4
    trend = store_reports.monthly_trend(r).collect()
    assert [x["label"] for x in trend] == ["2024-11", "2024-12", "2025-01", "2025-03"]
    assert [round(x["predicted"], 2) for x in trend] == [320.0, 422.86, 525.71, 731.43]


def test_trend_edge_cases(spark):
    r = records(spark)
    one = r.where(F.month("transaction_date") == 3)
    fit = store_reports.trend_fit(one).first()
    assert (fit["slope"], fit["intercept"], fit["months"]) == (0.0, 700.0, 1)
    assert [tuple(x) for x in store_reports.monthly_trend(one).collect()] == [("2025-03", 700.0, 700.0)]
    empty = r.where(F.lit(False))
    fit = store_reports.trend_fit(empty).first()
    assert (fit["slope"], fit["intercept"], fit["months"]) == (None, None, 0)
    assert store_reports.monthly_trend(empty).count() == 0
    assert [x[1] for x in store_reports.coupon_counts(empty).collect()] == [0, 0]


def golden_rows():
    """86 lines whose first appearances give the published keys."""
    city = {1: "Jakarta", 2: "Bandung", 4: "Yogyakarta", 8: "Medan", 14: "Makassar", 65: "Denpasar", 86: "Surabaya"}
    pay = {1: "Cash on Delivery", 2: "DANA", 3: "Transfer Bank", 4: "OVO", 14: "GoPay"}
    coupon = {1: "GRATISONGKIR", 2: "SALE20", 3: None, 6: "DISCOUNT10"}
    ship = {1: "Tiki", 3: "JNE", 5: "GrabExpress", 6: "POS Indonesia", 11: "GoSend"}
    category = {1: "1 day", 2: "2-3 days", 3: "5 days"}
    products = [12, 3, 5, 10, 11, 4, 7, 9, 1, 8, 2, 6]
    rows = []
    for n in range(1, 87):
        rows.append(
            (
                n,
                n,
                "2024-01-01",
                1.0,
                pay.get(n, pay[1]),
                ship.get(n, ship[1]),
                category.get(n, category[1]),
                coupon.get(n, coupon[1]) if n in coupon else coupon[1],
                city.get(n, city[1]),
                products[(n - 1) % 12],
                1.0,
            )
        )
    return rows


def test_golden_keys(spark):
    valid = valid_lines(staged_lines(export_rows(spark, golden_rows())))

    def keys(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])

    assert keys(dims.dim_city(valid)) == [
        ("Jakarta", 1), ("Bandung", 2), ("Yogyakarta", 4), ("Medan", 8), ("Makassar", 14), ("Denpasar", 65), ("Surabaya", 86)
    ]
    assert keys(dims.dim_payment_method(valid)) == [
        ("Cash on Delivery", 1), ("DANA", 2), ("Transfer Bank", 3), ("OVO", 4), ("GoPay", 14)
    ]
    assert keys(dims.dim_coupon(valid)) == [("GRATISONGKIR", 1), ("SALE20", 2), ("NO_COUPON", 3), ("DISCOUNT10", 6)]
    assert keys(dims.dim_shipping_method(valid)) == [
        ("Tiki", 1), ("JNE", 3), ("GrabExpress", 5), ("POS Indonesia", 6), ("GoSend", 11)
    ]
    assert keys(dims.dim_delivery_category(valid)) == [("Cepat", 1), ("Sedang", 2), ("Lambat", 3)]


def test_keys_do_not_depend_on_file_layout(spark):
    lines = export_rows(spark, golden_rows())
    a = dims.dim_city(valid_lines(staged_lines(lines))).collect()
    b = dims.dim_city(valid_lines(staged_lines(lines.repartition(7).unionByName(lines.limit(3))))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_null_city_keeps_its_fact_row(spark):
    rows = [EXAMPLE[0], EXAMPLE[1][:8] + (None,) + EXAMPLE[1][9:], EXAMPLE[2]]
    valid = valid_lines(staged_lines(export_rows(spark, rows)))
    dim = dims.dim_city(valid)
    fact = marts.fact_sales(valid, dim)
    assert fact.count() == 3
    assert fact.where(F.col("transaction_id") == 103).first()["city_id"] == 2
    assert dim.where(F.col("city").isNull()).first()["city_id"] == 2


def test_one_pass_dimensions_equal_separate_builders(spark, data_root):
    from tokomart.sources.export import read_export

    valid = valid_lines(staged_lines(read_export(spark, f"{data_root}/odd")))
    together = dims.build_dimensions(valid, marts.DIMENSION_BUILDERS)
    for name, build in marts.DIMENSION_BUILDERS.items():
        alone = build(valid)
        assert together[name].columns == alone.columns, name
        assert together[name].dtypes == alone.dtypes, name
        assert sorted(map(tuple, together[name].collect()), key=str) == sorted(map(tuple, alone.collect()), key=str), name
