"""Transformations from DataFrames to DataFrames.

Most only build a plan. A few run a job when called, to measure their input or to write a working table.
"""
