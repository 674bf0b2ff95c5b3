"""Relational operators of the weather and demand jobs.

Every function maps DataFrames to a DataFrame lazily; none runs an action.
"""
