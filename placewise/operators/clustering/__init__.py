"""Clustering operators for points, which are rows with an `array<double>` column named `vector`.

Points are deduplicated into *sites*: distinct vectors whose `weight` is the number of points they represent.
This prevents task skew when many points are identical. A *cohort* is a group of points that is clustered
independently, such as the points for one date; any number of cohorts are processed in the same Spark jobs.
"""
