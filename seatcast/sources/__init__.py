"""Readers for the admissions tables, and writers for forecasts, snapshots and running totals."""
