"""Ready-made reports: functions of ``(spark, folder)`` over the named tables in a folder.

Each module keeps, beside its functions, DuckDB SQL constants that state the
same results; the test-suite compares the two.
"""
