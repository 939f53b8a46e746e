"""Column expressions: text field parsing and model feature functions.

Everything here builds ``pyspark.sql.Column`` expressions from built-in
functions, so it runs inside whole-stage code generation on the executors.
"""
