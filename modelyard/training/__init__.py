"""Data-parallel training.

Each task takes optimizer steps or computes gradients on its own partition, and Spark sums the
results. Only the parameters and optimizer state, whose size is independent of the data, are ever
collected in one place.
"""
