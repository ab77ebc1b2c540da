"""Nearest-neighbour joins by cosine similarity.

Both sides of a search have a unique, sortable ``id`` and a ``vector`` of finite numbers. The result
has the query's other columns, the base row's other columns as ``neighbor_<name>``, a 1-based
``rank`` and the ``score``. Scores are rounded to nine decimals and ties are broken by lowest id, so
the result does not depend on partitioning. A query with no candidates produces one row with null
neighbour columns, rank and score.
"""

from modelyard.operators.search.approximate import (
    approximate_knn,
    probe_depths,
    projected_knn,
)
from modelyard.operators.search.exact import ExactSearch, knn_join, nn_classify
from modelyard.operators.search.ivf import IvfIndex, index_members, ivf_add
from modelyard.operators.search.kmeans import Centroids, ivf_train, ivf_train_all
from modelyard.operators.search.lists import SearchLimits, VectorSet

__all__ = [
    "Centroids",
    "ExactSearch",
    "IvfIndex",
    "SearchLimits",
    "VectorSet",
    "approximate_knn",
    "index_members",
    "ivf_add",
    "ivf_train",
    "ivf_train_all",
    "knn_join",
    "nn_classify",
    "probe_depths",
    "projected_knn",
]
