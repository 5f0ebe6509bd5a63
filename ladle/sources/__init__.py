"""Readers for source tables, and storage for results and intermediate tables."""
