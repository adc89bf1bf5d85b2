"""Storage for intermediate and published data on any file system that Spark supports."""
