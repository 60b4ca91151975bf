"""Readers for input tables, xlsx uploads, sheet cells and saved CSV exports."""
