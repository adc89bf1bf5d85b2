"""Clustering in which every center is an observed data value.

Each iteration assigns every value to its nearest center, then moves each center to the member
closest to the cluster mean. In both steps, ties go to the lower value. Clusters are numbered from 0
in ascending order of center. This differs from ``pyspark.ml.clustering.KMeans``, which uses the
means themselves as centers.

``assignment``  nearest-center assignment for given centers
``steps``       seeding and a single iteration, as plain aggregations
``cells``       the adaptive histogram used for end-to-end fitting
``fit``         end-to-end fitting on one column or a sum of columns
``grouped``     per-group fitting
``points``      distance-based fitting in two or more dimensions
``optimal``     near-optimal centers with a proven approximation bound
``reports``     summaries and comparisons of stored models
"""
