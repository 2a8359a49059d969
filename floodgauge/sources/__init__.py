"""Readers for tables, stored time series, saved metrics store responses and lab text files."""
