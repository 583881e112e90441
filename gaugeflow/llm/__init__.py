"""Prepare corpora for language models: filter, deduplicate, search, mix, format and pack."""

from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)
