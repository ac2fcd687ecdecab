"""Row-level functions that build Spark SQL expression strings.

Each function takes column names or other expressions and returns an expression that can be used in
``selectExpr``, ``where``, ``expr`` and ``spark.sql``. An expression string is sent to the JVM in one
call, whereas a tree of ``Column`` objects takes several calls per node. None of these functions
uses a Python UDF or depends on the session time zone.
"""
