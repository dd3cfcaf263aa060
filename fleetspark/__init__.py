"""fleetspark: Spark jobs over daily hard-drive fleet snapshots.

The library reads daily drive snapshot files (as CSV trees, quarterly ZIP
archives, or already-typed tables), classifies drive models by brand, and
builds failure reports and reliability statistics as plain DataFrame
functions. The caller owns the SparkSession; paths, quarter ranges and brand
rules are arguments.
"""

__version__ = "0.1.0"
