"""Admissions business logic, implemented as DataFrame transformations."""
