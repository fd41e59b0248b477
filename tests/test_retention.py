"""Old and failed versions go, those being read stay."""

import os

import pytest

from tokomart.sources.publish import committed_versions, read_published
from tokomart.sources.retention import OpenVersion, Versions


def publish(versions, rows, commit=True):
    publisher = versions.publisher()
    publisher.write("t", versions.spark.range(rows))
    if commit:
        publisher.commit()
    return publisher.version


def test_clean_up_keeps_newest_and_open_versions(spark, scratch):
    versions = Versions(spark, f"{scratch}/mart")
    first, second, third = (publish(versions, n) for n in (1, 2, 3))
    failed = publish(versions, 4, commit=False)
    last = publish(versions, 5)
    with versions.open(first) as reader:
        rows = reader.read("t")
        assert versions.clean_up(2) == [second, failed]
        assert committed_versions(spark, versions.root) == [first, third, last]
        assert rows.count() == 1
        assert not os.path.exists(f"{versions.root}/v={failed}")
        with pytest.raises(FileNotFoundError):
            versions.open(second)
    assert versions.clean_up(2) == [first]
    assert versions.clean_up(2) == []
    assert read_published(spark, versions.root, "t").count() == 5


def test_versions_of_other_runs_stay(spark, scratch):
    earlier = publish(Versions(spark, f"{scratch}/mart"), 1)
    versions = Versions(spark, f"{scratch}/mart")
    publish(versions, 2)
    assert versions.clean_up(1) == []
    with versions.open(earlier) as reader:
        assert reader.read("t").count() == 1


def test_reader_arriving_during_the_clean_up_keeps_its_version(spark, scratch, monkeypatch):
    versions = Versions(spark, f"{scratch}/mart")
    old = publish(versions, 1)
    publish(versions, 2)
    remove, readers = versions._remove, []

    def reader_first(folder):
        if not readers:
            readers.append(OpenVersion(spark, versions.root, old))
        remove(folder)

    monkeypatch.setattr(versions, "_remove", reader_first)
    assert versions.clean_up(1) == []
    assert old in committed_versions(spark, versions.root)
    assert readers[0].read("t").count() == 1
    readers[0].close()
    assert versions.clean_up(1) == [old]


def test_one_version_must_stay(spark, scratch):
    with pytest.raises(ValueError):
        Versions(spark, scratch).clean_up(0)
