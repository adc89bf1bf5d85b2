"""Lightweight models trained on aggregates of the city table.

Training uses integer counts and sums, which don't depend on task completion order, so results are
reproducible.
"""
