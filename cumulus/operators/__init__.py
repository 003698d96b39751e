"""Reusable DataFrame operators: ranking, series, band joins, sequences, sketches and graphs."""
