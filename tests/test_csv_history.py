"""CSV files with different headers become one typed table."""

import os

import pytest

from tokomart.plans.csv_history import import_csv_history
from tokomart.sources.csv import read_csv_by_header


def write(folder, month, text):
    os.makedirs(f"{folder}/file_month={month}")
    with open(f"{folder}/file_month={month}/export.csv", "w", newline="") as out:
        out.write(text)


def test_fields_are_matched_by_name(spark, scratch):
    # made-up exports: a missing column, another order, and quotes, commas and line breaks in text
    write(scratch, "2023-01", 'transaction_id,city,delivery_time\n1," A ","2 days.\nCall ""first"", please"\n2,NA,\n')
    write(scratch, "2023-02", "sales_factor,extra,city,transaction_date,transaction_id\n0.1,x,B,2023-2-3,3\n,y,-,31/12/2023,4\n")
    write(scratch, "2023-03", "transaction_id,city\n")
    got = import_csv_history(spark, scratch, f"{scratch}-table").orderBy("file_month", "record_no").collect()
    assert [(r.file_month, r.record_no, r.transaction_id, r.city, r.delivery_time, r.sales_factor) for r in got] == [
        ("2023-01", 1, 1, " A ", '2 days.\nCall "first", please', None),
        ("2023-01", 2, 2, None, None, None),
        ("2023-02", 1, 3, "B", None, 0.1),
        ("2023-02", 2, 4, "-", None, None),
    ]
    assert [str(r.transaction_date) for r in got] == ["None", "None", "2023-02-03", "None"]


def test_too_many_columns_fail(spark, scratch):
    write(scratch, "2023-01", "a,b,c\n1,2,3\n")
    assert [tuple(r) for r in read_csv_by_header(spark, scratch, ["c"], "file_month", 3).collect()] == [("2023-01", 1, "3")]
    with pytest.raises(Exception, match="more than 2 columns"):
        read_csv_by_header(spark, scratch, ["c"], "file_month", 2).collect()


def test_headers_are_found_without_sorting_records(spark, scratch):
    write(scratch, "2023-01", "a,b\n1,2\n")
    records = read_csv_by_header(spark, scratch, ["b"], "file_month")
    assert "SortAggregate" not in records._jdf.queryExecution().executedPlan().toString()
