"""Keyword analytics and tabular classification on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers, writers and stored tables), ``streaming``
(file streams) and ``plans`` (jobs over a folder of tables).
"""

__version__ = "0.1.0"
