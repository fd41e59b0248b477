"""tokomart: retail purchase marts and reports on Apache Spark.

The package turns the raw daily export of an online shop's purchases into
typed, validated lines, three star-schema marts (sales, payment, shipping),
a reporting record store, and a set of reports and analyses.  Everything is
expressed with the DataFrame API so that Catalyst plans it and the work is
spread over the cluster.

Sub-packages:

* ``functions``  - Column expressions (text cleaning, dates, delivery rules).
* ``sources``    - reading the export and the record store, staging and
                   publishing tables.
* ``operators``  - reusable DataFrame -> DataFrame building blocks
                   (lines, current versions, dimensions, lookups, fits).
* ``plans``      - the jobs and reports, each callable as ``fn(spark, data_dir)``.
* ``streaming``  - Structured Streaming variants over arriving export files.
"""

__version__ = "0.1.0"
