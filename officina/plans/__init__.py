"""Ready-made jobs of ``(spark, location) -> DataFrame`` with their reference SQL."""
