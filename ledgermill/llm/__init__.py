"""Operators that prepare text and embeddings for LLM training. The rest of the library does not depend on them."""

from ledgermill.workers import register_pickle_by_value

register_pickle_by_value(__name__)
