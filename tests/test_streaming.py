"""Streaming jobs over export files written by the test (made-up lines)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tokomart.operators.lines import type_lines
from tokomart.schema import EXPORT_SCHEMA
from tokomart.streaming import exports


def line(line_no, day, export_day, city="A", amount=10.0, tx=None):
    return (
        tx or line_no, 1, day.isoformat(), amount, "KasPay", "KirimKilat", "1 day", None, city, 1, 1.0, export_day, line_no
    )


def write_files(spark, folder, files):
    for i, rows in enumerate(files):
        path = f"{folder}/file{i:03d}"
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i, 1_600_000_000 + i))


def test_watermark_drops_only_lines_before_it(spark, scratch):
    d = dt.date(2024, 1, 20)
    e1, e2 = dt.date(2024, 1, 21), dt.date(2024, 1, 22)
    files = [
        [line(1, d, e1), line(2, d - dt.timedelta(days=3), e1)],
        # watermark for this file: 2024-01-20 minus 7 days = 2024-01-13
        [line(3, dt.date(2024, 1, 13), e2), line(4, dt.date(2024, 1, 12), e2), line(1, d, e1)],
    ]
    src = f"{scratch}/src"
    write_files(spark, src, files)
    out = exports.stream_daily_sales(spark, f"{src}/*", f"{scratch}/res", f"{scratch}/ck", files_per_batch=1)
    got = {r[0]: r[1] for r in out.collect()}
    assert got == {d: 1, d - dt.timedelta(days=3): 1, dt.date(2024, 1, 13): 1}
    dropped = {r[0]: r[1] for r in exports.dropped_late_lines(spark, f"{scratch}/res").collect()}
    assert dropped[e2] == 1


def test_same_result_for_any_batching(spark, scratch):
    base = dt.date(2024, 3, 1)
    files = []
    n = 0
    for day in range(12):
        rows = []
        for j in range(5):
            n += 1
            purchase = base + dt.timedelta(days=day - (15 if j == 0 else 0))
            rows.append(line(n, purchase, base + dt.timedelta(days=day), city=f"C{j % 3}", amount=float(n)))
        files.append(rows)
    files.append(files[3])  # a file delivered twice
    results = []
    for per_batch in (1, 4, 50):
        root = f"{scratch}/b{per_batch}"
        write_files(spark, f"{root}/src", files)
        daily = exports.stream_daily_sales(spark, f"{root}/src/*", f"{root}/d", f"{root}/ck1", per_batch)
        city = exports.stream_sales_by_city(spark, f"{root}/src/*", f"{root}/c", f"{root}/ck2", per_batch)
        results.append((sorted(map(tuple, daily.collect())), sorted(map(tuple, city.collect()), key=str)))
    assert results[0] == results[1] == results[2]
    city_lines = sum(r[1] for r in results[0][1])
    assert city_lines == n


def test_restart_applies_each_batch_once(spark, scratch):
    base = dt.date(2024, 5, 1)
    files = [[line(i * 10 + j, base, base + dt.timedelta(days=i), tx=100 + j) for j in range(3)] for i in range(4)]
    src = f"{scratch}/src"
    write_files(spark, src, files[:2])
    exports.stream_latest_purchases(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck", 1)
    write_files(spark, f"{scratch}/src2", files[2:])
    for name in os.listdir(f"{scratch}/src2"):
        os.rename(f"{scratch}/src2/{name}", f"{src}/{name}x")
    table = exports.stream_latest_purchases(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck", 1)
    rows = {r["transaction_id"]: r["line_no"] for r in table.collect()}
    assert rows == {100: 30, 101: 31, 102: 32}
    assert table.where(F.col("transaction_id") == 100).count() == 1


def test_a_full_table_needs_no_deltas(spark, scratch):
    """Written after every batch, the table is all there is to read; with deltas in between it holds the same."""
    day = dt.date(2024, 7, 1)
    batches = [[line(i * 10 + j, day, day + dt.timedelta(days=i), tx=100 + i + j) for j in range(3)] for i in range(5)]
    tables = {}
    for every in (1, 3):
        handle = exports.latest_handler(f"{scratch}/every{every}", every)
        for i, rows in enumerate(batches):
            handle(type_lines(spark.createDataFrame(rows, EXPORT_SCHEMA)), i)
        tables[every] = exports.current_table(spark, f"{scratch}/every{every}")
    assert sorted(map(tuple, tables[1].collect())) == sorted(map(tuple, tables[3].collect()))
    assert tables[1].count() == 7
    assert not os.path.exists(f"{scratch}/every1/deltas")
    assert "Exchange" not in tables[1]._jdf.queryExecution().executedPlan().toString()


def test_watermark_stream_restart_matches_one_run(spark, scratch):
    base = dt.date(2024, 6, 1)
    files = []
    n = 0
    for day in range(10):
        rows = []
        for j in range(4):
            n += 1
            late = 12 if j == 0 else 0  # one line per file is for an old purchase
            rows.append(line(n, base + dt.timedelta(days=day - late), base + dt.timedelta(days=day), amount=float(n)))
        files.append(rows)
    one = f"{scratch}/one"
    write_files(spark, f"{one}/src", files)
    whole = exports.stream_daily_sales(spark, f"{one}/src/*", f"{one}/res", f"{one}/ck", 2)
    two = f"{scratch}/two"
    write_files(spark, f"{two}/src", files[:5])
    exports.stream_daily_sales(spark, f"{two}/src/*", f"{two}/res", f"{two}/ck", 2)
    write_files(spark, f"{two}/later", files[5:])
    for name in sorted(os.listdir(f"{two}/later")):
        os.rename(f"{two}/later/{name}", f"{two}/src/{name}_later")
    resumed = exports.stream_daily_sales(spark, f"{two}/src/*", f"{two}/res", f"{two}/ck", 2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    dropped_one = sorted(map(tuple, exports.dropped_late_lines(spark, f"{one}/res").collect()))
    dropped_two = sorted(map(tuple, exports.dropped_late_lines(spark, f"{two}/res").collect()))
    assert dropped_one == dropped_two and sum(r[1] for r in dropped_one) > 0


def test_late_and_split_files_lose_no_lines(spark, scratch):
    """A day in three files over three batches, a file ten days late, and a late copy."""
    day = dt.date.fromisoformat
    first = line(1, day("2024-03-20"), day("2024-03-20"))
    batches = [
        [first],
        [line(2, day("2024-03-12"), day("2024-03-20"))],
        [line(3, day("2024-03-11"), day("2024-03-20")), first],
        [line(4, day("2024-03-10"), day("2024-03-10")), line(5, day("2024-03-01"), day("2024-03-21")), first],
    ]
    handlers = {
        "city": exports.city_totals_handler(f"{scratch}/city"),
        "daily": exports.daily_watermark_handler(f"{scratch}/daily"),
        "latest": exports.latest_handler(f"{scratch}/latest"),
    }
    for i, rows in enumerate(batches):
        batch = type_lines(spark.createDataFrame(rows, EXPORT_SCHEMA))
        for handle in handlers.values():
            handle(batch, i)
    assert exports.read_published(spark, f"{scratch}/city", "sales_by_city").first()["lines"] == 5
    assert exports.read_published(spark, f"{scratch}/latest", "current_purchases").count() == 5
    dropped = {str(r.export_date): r.dropped_lines for r in exports.dropped_late_lines(spark, f"{scratch}/daily").collect()}
    assert dropped == {"2024-03-10": 0, "2024-03-20": 0, "2024-03-21": 1}
