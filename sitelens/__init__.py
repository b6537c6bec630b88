"""sitelens: Spark-native analytics for construction schedules, risk registers and project documents.

Every job is a plan of DataFrame operators and ``pyspark.ml`` stages, so Catalyst prunes, pushes
down and shuffles the work across the cluster. See README.md for the job catalogue.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
