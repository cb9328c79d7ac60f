"""Prepare text corpora for language model training: filter, deduplicate, search, pack, encode.

Document operators read the ``doc_id`` (integer) and ``text`` columns. The rest of the
library does not depend on this package.
"""
