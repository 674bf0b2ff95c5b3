"""Operators that turn crawled text into training data."""
