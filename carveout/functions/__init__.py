"""Helpers for column expressions and DataFrames."""
