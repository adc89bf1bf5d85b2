"""Readers and writers for text files and gazetteer tables."""
