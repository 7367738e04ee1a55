"""Jobs: each reads the raw tables from a data folder and returns its result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``incident_log.parquet``,
``event_requests.parquet`` and ``route_requests.parquet``.
"""
