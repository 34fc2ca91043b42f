"""Column-level transformations as Spark SQL expressions.

Every function takes and returns SQL expression strings, so results compose freely and work with
``selectExpr``, ``where``, ``pyspark.sql.functions.expr`` and ``spark.sql``. Everything runs in the
JVM, and a projection with hundreds of nested calls takes one Py4J message instead of one per call.
"""
