"""Row-level SQL expression builders.

These functions take column names or SQL expressions and return SQL strings for `selectExpr` or `F.expr`. The feature
table needs thousands of expression nodes, and passing them as strings is much faster than one JVM call per node.
"""
