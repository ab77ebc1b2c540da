"""Spark jobs for machine-learning data workflows.

``plans`` contains end-to-end jobs over tables. They are built from ``operators`` (DataFrame
transformations), ``functions`` (column expressions), ``sources`` (readers and writers),
``training`` and ``streaming``. ``models`` contains helpers that process one batch inside a task.
"""

__version__ = "0.1.0"
