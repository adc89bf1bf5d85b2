"""Batch jobs that read from and write to paths. Each also returns its result for downstream use.

The ``cities`` and ``regions`` inputs are text files, directories of text files, or tables of lines;
see ``placemill.sources.text``. Headers and malformed lines never cause a job to fail. A job fails
if its output already exists, unless it is documented to replace it through a ``PublishedFolder``.
"""
