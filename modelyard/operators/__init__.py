"""DataFrame-to-DataFrame transformations.

Column name arguments also accept a Spark SQL expression unless documented otherwise. Operators are
designed for skewed data and never process a whole group in a single task, because any run, class,
dataset or repeated value may account for a large share of the rows.
"""
