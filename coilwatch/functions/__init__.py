"""Row-level expressions.

Except for the Arrow functions in `signal`, these take and return Spark SQL strings for `selectExpr`, `where` or
`expr`. Projecting hundreds of features then costs one JVM call per column rather than one per operator.
"""
