"""SQL expression builders for string columns. Expressions run in the JVM and never raise on dirty input.

Each function takes and returns Spark SQL strings, so ``is_date(strip("ship_date"))`` can be passed
directly to ``where``, ``selectExpr`` or ``expr``. A rule set has thousands of expression nodes:
building it as a string needs no SparkSession and takes one JVM call instead of one per node.
"""
