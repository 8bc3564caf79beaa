"""Operators: functions from DataFrames to a DataFrame, doing no I/O."""
