"""Removing old and failed versions without disturbing anyone still reading.

A reader opens a version by leaving a mark in ``_readers/<version>`` and
takes the mark away when it has finished.  A clean-up first withdraws a
version's commit record, so that nobody new can open it, then looks for
marks once more, and puts the record back if a reader came in between.
Only then do files go.

Only versions published through the same :class:`Versions` are ever removed.
Versions of other runs are counted, but stay.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tokomart.sources.publish import COMMIT_DIR, Publisher, committed_versions

READER_DIR = "_readers"


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


class OpenVersion:
    """One version held open for reading; close it, or use it in a ``with`` statement.

    Raises ``FileNotFoundError`` if the version is not (or no longer) published.
    """

    def __init__(self, spark: SparkSession, root: str, version: str):
        self.spark = spark
        self.folder = f"{root}/v={version}"
        self._mark = f"{root}/{READER_DIR}/{version}/{uuid.uuid4().hex}"
        storage, mark = _storage(spark, self._mark)
        storage.create(mark, False).close()
        if version not in committed_versions(spark, root):
            self.close()
            raise FileNotFoundError(f"version {version} is not published under {root}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def close(self) -> None:
        storage, mark = _storage(self.spark, self._mark)
        storage.delete(mark, False)

    def __enter__(self) -> OpenVersion:
        return self

    def __exit__(self, *error) -> None:
        self.close()


class Versions:
    """The versions that one run publishes under ``root``, one after another."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: list[Publisher] = []

    def publisher(self) -> Publisher:
        """A publisher for a new version in a folder that no other run uses."""
        made = Publisher(self.spark, self.root, f"{time.time_ns():020d}-{uuid.uuid4().hex}")
        self.made.append(made)
        return made

    def open(self, version: str) -> OpenVersion:
        return OpenVersion(self.spark, self.root, version)

    def _has_readers(self, version: str) -> bool:
        storage, marks = _storage(self.spark, f"{self.root}/{READER_DIR}/{version}")
        return storage.exists(marks) and len(storage.listStatus(marks)) > 0

    def _remove(self, folder: str) -> None:
        storage, place = _storage(self.spark, folder)
        storage.delete(place, True)

    def clean_up(self, keep: int) -> list[str]:
        """Removes this run's versions beyond the newest ``keep`` complete ones, and returns them.

        Versions that a reader has open stay.  A version without a commit
        record counts as failed, so call this between two publishes, not
        during one.
        """
        if keep < 1:
            raise ValueError("at least one version must stay")
        complete = committed_versions(self.spark, self.root)
        removed = []
        for made in list(self.made):
            version = made.version
            if version in complete[-keep:] or self._has_readers(version):
                continue
            if version in complete:
                self._remove(f"{self.root}/{COMMIT_DIR}/version={version}")
                if self._has_readers(version):
                    made.commit()
                    continue
            self._remove(made.folder)
            self.made.remove(made)
            removed.append(version)
        return removed
