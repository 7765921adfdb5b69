"""The shop's analyses as functions from DataFrames to DataFrames.

Some run a job while they build their plan, to look for hot keys or to store an intermediate result.
"""
