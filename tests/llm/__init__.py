"""Tests for the corpus operators and the pipeline built from them."""
