"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Column names that start with an underscore are reserved for the operators' temporary columns.
"""
