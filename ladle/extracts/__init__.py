"""Flat extracts and simple aggregates for analysts. Each is a single step over full tables.

They take the same arguments as the jobs in ``ladle.plans``.
"""
