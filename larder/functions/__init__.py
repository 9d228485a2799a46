"""Row-level expression builders that use only Spark's built-in functions.

Each builder takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``expr``. The whole expression is sent to the JVM in one call instead of one call per operator, which
keeps planning time low relative to the run time of a search or a micro-batch.
"""
