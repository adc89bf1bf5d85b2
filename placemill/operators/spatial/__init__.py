"""Spatial operators on 2D points. Neighbours are found by joining on grid cells."""
