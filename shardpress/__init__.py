"""shardpress: load sharded, compressed wiki XML dumps into analysis-ready tables with Spark.

The package is a set of DataFrame functions. Sources read listings, landed shard files and
the loader's bookkeeping tables; operators frame pages into one-line records, plan downloads
and check the store; plans compose them into jobs; streaming keeps the same answers current
as rows arrive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
