"""Seatcast: forecast which school offers convert to attending pupils, using Spark."""

__version__ = "0.1.0"
