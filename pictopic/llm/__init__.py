"""Corpus preparation for language model training: filter, deduplicate, search, mix, shard and tokenize.

The rest of the library does not depend on this package.
"""

from pictopic.session import register_pickle_by_value

register_pickle_by_value()
