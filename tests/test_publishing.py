"""Publishing, re-runs and resuming."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tokomart.operators.lines import staged_lines, valid_lines
from tokomart.plans import incremental, marts
from tokomart.plans.runlog import LOG_SCHEMA, append_run, read_log
from tokomart.plans.staging import write_staged
from tokomart.sources.export import read_export
from tokomart.sources.publish import Publisher, latest_version, read_published


def test_failed_publish_keeps_previous(spark, scratch):
    root = f"{scratch}/mart"
    first = Publisher(spark, root)
    first.write("t", spark.range(3))
    first.commit()
    second = Publisher(spark, root)
    second.write("t", spark.range(10))
    # the run stops before its commit
    assert read_published(spark, root, "t").count() == 3
    assert latest_version(spark, root) == first.version


def test_mart_rerun_publishes_same_rows(spark, small_dir, scratch):
    staged = write_staged(spark, read_export(spark, small_dir), f"{scratch}/stage")
    a = marts.publish_mart(spark, "payment_mart", staged, f"{scratch}/m")["fact_payment"]
    rows_a = sorted(map(tuple, a.collect()), key=str)
    b = marts.publish_mart(spark, "payment_mart", staged, f"{scratch}/m")["fact_payment"]
    assert sorted(map(tuple, b.collect()), key=str) == rows_a
    assert a.count() == valid_lines(staged).count()


def test_missing_export_fails(spark, scratch):
    with pytest.raises(Exception):
        marts.sales_mart(spark, f"{scratch}/nothing-here", root=f"{scratch}/out")


def test_incremental_equals_full_rebuild_and_reruns_once(spark, small_dir, scratch):
    raw = read_export(spark, small_dir)
    dates = sorted(r[0] for r in raw.select("export_date").distinct().collect())
    cut = dates[len(dates) // 2]
    log_root = f"{scratch}/log"
    started = dt.datetime(2025, 1, 1)
    append_run(spark, log_root, "sales_mart", "succeeded", started, cut)
    mart_root = f"{scratch}/sales"
    first = incremental.resume_sales_mart(spark, raw, mart_root, log_root)
    assert first.count() == valid_lines(staged_lines(raw.where(F.col("export_date") > F.lit(cut)))).count()
    # a second run finds nothing pending and changes nothing
    incremental.resume_sales_mart(spark, raw, mart_root, log_root)
    tables = incremental.published_sales_mart(spark, mart_root)
    full = marts.publish_mart(spark, "sales_mart", staged_lines(raw), f"{scratch}/full")
    for name in ("dim_city", "dim_date", "dim_customer", "dim_product", "fact_sales"):
        got = sorted(map(tuple, tables[name].collect()), key=str)
        want = sorted(map(tuple, full[name].collect()), key=str)
        assert got == want, name
    log = read_log(spark, log_root).where(F.col("job") == "sales_mart").orderBy("run_id").collect()
    assert [r["status"] for r in log] == ["succeeded"] * 3
    assert log[-1]["committed_through"] == dates[-1]
    assert read_log(spark, log_root).schema == LOG_SCHEMA


def test_daily_refresh_counts(spark, small_dir, scratch):
    out = {r[0]: r[1] for r in marts.daily_mart_refresh(spark, small_dir, root=scratch).collect()}
    staged = staged_lines(read_export(spark, small_dir))
    valid = valid_lines(staged)
    assert out["fact_sales"] == out["fact_payment"] == out["fact_shipping"] == valid.count()
    assert set(out) == {
        "dim_date", "dim_customer", "dim_product", "dim_city", "dim_payment_method", "dim_coupon",
        "dim_shipping_method", "dim_delivery_category", "fact_sales", "fact_payment", "fact_shipping",
        "purchase_records",
    }
    jobs = read_log(spark, f"{scratch}/load_log").groupBy("job").count().collect()
    assert {r[0] for r in jobs} >= {"sales_mart", "payment_mart", "shipping_mart", "records_refresh"}


@pytest.mark.parametrize("mart", ["sales_mart", "payment_mart", "shipping_mart"])
def test_star_checks_pass_on_a_correct_build(spark, data_root, scratch, mart):
    from tokomart.plans.checks import STAR_LOOKUPS, reconcile_mart

    rows = reconcile_mart(spark, f"{data_root}/odd", mart, root=scratch).collect()
    lookups, has_measures = STAR_LOOKUPS[mart]
    assert len(rows) == 1 + len(lookups) + (2 if has_measures else 0)
    assert all(r["ok"] for r in rows)


def test_star_checks_catch_a_broken_key(spark, small_dir, scratch):
    from tokomart.plans.checks import star_checks

    staged = write_staged(spark, read_export(spark, small_dir), f"{scratch}/stage")
    tables = marts.publish_mart(spark, "sales_mart", staged, f"{scratch}/m")
    broken = dict(tables, dim_city=tables["dim_city"].unionByName(tables["dim_city"].limit(1)))
    checks = {r["check"]: r["ok"] for r in star_checks(valid_lines(staged), broken).collect()}
    assert checks["fact_rows"] and not checks["city_keys"]


def test_current_table_upserted_in_two_steps_equals_one_pass(spark, data_root):
    from tokomart.operators.lines import type_lines
    from tokomart.operators.versions import latest_versions
    from tokomart.plans.current import upsert_current

    typed = type_lines(read_export(spark, f"{data_root}/odd"))
    dates = sorted(r[0] for r in typed.select("export_date").distinct().collect())
    cut = dates[len(dates) // 2]
    first = latest_versions(typed.where(F.col("export_date") <= F.lit(cut)))
    stepped = upsert_current(first, typed.where(F.col("export_date") > F.lit(cut)))
    once = latest_versions(typed)
    assert sorted(map(tuple, stepped.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_merge_into_records_is_idempotent(spark, data_root, scratch):
    from tokomart.operators.lines import type_lines
    from tokomart.plans.store import merged_records
    from tokomart.sources.records import read_records

    folder = f"{data_root}/odd"
    typed = type_lines(read_export(spark, folder))
    once = merged_records(read_records(spark, folder), typed)
    once.write.parquet(f"{scratch}/once")
    once = spark.read.parquet(f"{scratch}/once")
    twice = merged_records(once, typed)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_sales_mart_resumes_after_a_stop_between_facts_and_dimensions(spark, small_dir, scratch, monkeypatch):
    raw = read_export(spark, small_dir).where("export_date < '2023-03-01'")
    cut = dt.date(2023, 1, 31)
    mart_root, log_root = f"{scratch}/sales", f"{scratch}/log"
    append_run(spark, log_root, "sales_mart", "succeeded", dt.datetime(2025, 1, 1), cut)
    commit, write_facts = Publisher.commit, incremental.write_facts

    def stop(*args):
        raise RuntimeError("stopped")

    # each run gets one write further than the one before
    monkeypatch.setattr(incremental, "write_facts", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.resume_sales_mart(spark, raw, mart_root, log_root)
    monkeypatch.setattr(incremental, "write_facts", write_facts)
    monkeypatch.setattr(Publisher, "commit", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.resume_sales_mart(spark, raw, mart_root, log_root)
    monkeypatch.setattr(Publisher, "commit", commit)
    incremental.resume_sales_mart(spark, raw, mart_root, log_root)
    tables = incremental.published_sales_mart(spark, mart_root)
    full = marts.publish_mart(spark, "sales_mart", staged_lines(raw), f"{scratch}/full")
    for name in ("dim_city", "dim_date", "dim_customer", "dim_product", "fact_sales"):
        assert sorted(map(tuple, tables[name].collect()), key=str) == sorted(map(tuple, full[name].collect()), key=str), name


def test_failed_daily_jobs_publish_nothing_and_are_logged(spark, small_dir, scratch, monkeypatch):
    raw = read_export(spark, small_dir).where("export_date < '2023-03-01'")
    build_fact = marts.build_fact

    def only_payment(mart, *args):
        if mart != "payment_mart":
            raise RuntimeError("stopped")
        return build_fact(mart, *args)

    def statuses(log):
        return {(r["job"], r["status"]) for r in read_log(spark, log).collect()}

    monkeypatch.setattr(marts, "build_fact", only_payment)
    with pytest.raises(RuntimeError, match="2 job"):
        marts.refresh_all(spark, raw, f"{scratch}/one", f"{scratch}/log")
    published = f"{scratch}/one/marts"
    assert read_published(spark, published, "dim_coupon").count() > 0
    assert read_published(spark, published, "fact_payment").count() > 0
    assert latest_version(spark, published, "dim_city") is None
    assert statuses(f"{scratch}/log") == {
        ("sales_mart", "failed"), ("payment_mart", "succeeded"), ("shipping_mart", "failed"), ("records_refresh", "succeeded")
    }

    with pytest.raises(Exception):
        marts.refresh_all(spark, raw.drop("city"), f"{scratch}/two", f"{scratch}/log2")
    assert statuses(f"{scratch}/log2") == {(job, "failed") for job in (*marts.MART_FACT, "records_refresh")}
