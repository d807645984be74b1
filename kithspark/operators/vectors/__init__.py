"""Sparse matrix factorization and maximum inner product search."""

from kithspark.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
