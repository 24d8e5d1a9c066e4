"""Cost prediction and care-quality reporting for health-insurance claims, on Spark.

``plans`` contains the runnable jobs. They are built from ``sources`` (file I/O), ``functions`` (column
expressions), ``operators`` (DataFrame transformations), ``models`` (Spark ML estimators) and ``streaming``.
"""

__version__ = "0.1.0"
