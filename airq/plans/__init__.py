"""Jobs composed from the operators; each takes ``(spark, tables_dir)``."""
