"""Builders for scalar Spark SQL expressions.

Each function takes Spark SQL expressions, usually column names, and returns an expression. The results
can be composed and used wherever Spark accepts SQL strings: ``selectExpr``, ``where`` or ``F.expr``.
Malformed input yields null and never fails a task, regardless of ANSI mode.
"""
