"""End-to-end jobs. Each ``*(spark, tables_dir)`` function returns the job's main DataFrame lazily."""
