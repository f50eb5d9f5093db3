"""Column expressions: rounding, exact means, row metrics and name forms.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none of them calls back into Python.
"""
