"""Analytical DataFrame transformations. Each takes a typed panel unless documented otherwise."""
