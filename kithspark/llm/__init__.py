"""Corpus preprocessing for language model training: filtering, deduplication and packing.

Every operator processes texts in full, without truncation, and returns an empty result for empty input.
Nothing else in the library depends on this package.
"""

from kithspark.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
