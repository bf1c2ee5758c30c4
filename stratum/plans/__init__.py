"""Domain jobs; each module exposes ``(spark, data_dir) -> DataFrame`` entry points."""
