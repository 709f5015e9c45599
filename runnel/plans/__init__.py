"""Jobs over the stored tables: each is a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one Parquet file per table
(``word_events.parquet``, ``message_log.parquet``, ...).
"""
