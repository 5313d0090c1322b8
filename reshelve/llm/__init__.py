"""Corpus preprocessing for language model training: filtering, deduplication, formatting and packing."""

from reshelve.functions.arrow import register_module_by_value

register_module_by_value(__name__)
