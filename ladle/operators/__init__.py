"""Reusable DataFrame transformations shared by the jobs in ``ladle.plans``."""
