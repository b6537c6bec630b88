"""Feature stages and estimators. Everything is a ``pyspark.ml`` stage, so one ``PipelineModel``
saves and reloads encoders, text encoder and estimator together."""
