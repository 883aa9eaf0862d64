"""Named queries: every report, model and job as a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries never modify the data directory. Those that wrap a write job perform a dry run on scratch copies and
return the job's output. Dates are keyword arguments that default to those of the standard loads as of ``AS_OF``.
Each module has a companion ``<module>_sql`` that defines the expected results in DuckDB SQL.
"""

from datetime import date

from marketbars.functions.epoch import DateSpan

AS_OF = date(2022, 6, 16)
# Date ranges for the vendor's full minute bar history, a regular load, and recent splits.
VENDOR_SPAN = DateSpan(date(2001, 1, 1), AS_OF)
REGULAR_SPAN = DateSpan(date(2005, 1, 1), AS_OF)
SPLIT_WINDOW = DateSpan(date(2022, 5, 10), AS_OF)
