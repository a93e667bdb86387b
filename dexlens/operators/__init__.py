"""Indicators and reports: functions from DataFrames to a DataFrame.

Operators never collect data to the driver and never depend on ANSI mode.  They
keep full precision (bigint, double) and return days as ``DateType``; narrowing
to stored column types happens only at the sink.
"""
