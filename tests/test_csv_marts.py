"""Marts from a plain CSV export.  The records are made up for the tests."""

import datetime as dt

import pytest
from tokomart.schema import SOURCE_COLUMNS
from tokomart.sources.csv import read_written_csv, write_csv
from tokomart.sources.publish import Publisher, read_published

HEADER = ",".join(SOURCE_COLUMNS)
EXPORT = [
    HEADER + '\n1,10,2024-01-05,100.5,KasPay,"Kurir, ""Toko""","2 days.\nOr 3.\n",,Kota,3,1.0\n2,,NA,1,KasPay,JNE,besok,NA,Desa,3,1\n',
    HEADER + '\n3,10,2024-1-6,-2.25, kas\\pay ,JNE,,HEMAT10,Desa,,2\n4,11,2024-01-05,1.0E7,KasPay,JNE,"a\r\nb",-,Kota,3,1.0\n',
]


@pytest.fixture()
def export(scratch):
    for i, text in enumerate(EXPORT):
        with open(f"{scratch}/part-{i}.csv", "w", newline="") as f:
            f.write(text)
    return f"{scratch}/part-*.csv"


def test_published_csv_keeps_every_value(spark, scratch):
    text = ["", None, " a ", '"', 'x"y', "\\", '\\"', "a,b", "a\nb", "\r", "\r\n", "#", "null", "é "]
    rows = [(i, t, None if i % 2 else i / 3, None if i % 3 else dt.date(2024, 1, 1 + i)) for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, "i long, t string, x double, d date")
    back = Publisher(spark, f"{scratch}/p", as_csv=True).write("t", df.repartition(2))
    assert sorted(map(tuple, back.collect())) == rows
    one = spark.createDataFrame([(1,), (None,), (3,)], "id long")
    write_csv(one, f"{scratch}/one")
    assert {r.id for r in read_written_csv(spark, f"{scratch}/one", one.schema).collect()} == {1, None, 3}
