"""shoplens: retail order analytics and category recommendation on Spark.

The package is a set of plain functions that take and return Spark
DataFrames.  ``sources`` reads and writes the marketplace tables,
``functions`` holds column expressions, ``operators`` the relational,
profiling, feature, model and evaluation building blocks, ``plans`` the
end-to-end jobs that take ``(spark, root)``, and ``streaming`` the
incremental versions of the headline reports.
"""

__version__ = "0.1.0"
