"""Jobs: each report as a function of ``(spark, source_dir, cfg)``.

``source_dir`` is a folder with one Parquet dataset per source table. A job
builds its plan lazily and returns the DataFrame; nothing is collected.
"""
