"""Jobs and reports.  Each public ``fn(spark, data_dir)`` reads the tables in
``data_dir`` (``purchases``, ``purchase_records``, ``dimension_keys``,
``load_log``) and returns a DataFrame; the DataFrame-level functions next to
them hold the logic and can be reused on any input of the same layout."""
