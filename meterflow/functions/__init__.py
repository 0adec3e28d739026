"""Building blocks for column expressions.

Every function here takes and returns Spark SQL strings, so expressions compose freely, work inside lambdas, and reach
the JVM in one call. Caller-supplied values are interpolated only through `sql.literal`.
"""
