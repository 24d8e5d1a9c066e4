"""Risk models as Spark ML estimators. Each fitted model adds ``score`` and ``predicted`` to a feature table."""
