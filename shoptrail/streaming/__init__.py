"""Operators and utilities for running the batch rules on Structured Streaming."""
