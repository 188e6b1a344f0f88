"""canvass: survey analytics on Spark.

Cleans, encodes and profiles categorical survey responses and builds report tables,
statistics and association tests from them, all as native Spark DataFrame plans.
"""

__version__ = "0.1.0"
