"""Cleaning, statistics, joins and clustering for large gazetteers, on PySpark.

Each layer depends only on those listed before it:

``functions``  column expressions
``storage``    shared scratch directory and atomic output publishing
``operators``  DataFrame transformations
``sources``    readers and writers for text files and tables
``jobs``       batch jobs that read and write paths; ``streaming`` holds the streaming versions
``plans``      named queries over a directory of gazetteer tables
``cli``        command-line interface
"""

__version__ = "0.1.0"
