"""Generic DataFrame operators with no admissions-specific logic."""
