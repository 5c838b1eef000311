"""Text corpus preparation for language model training: filtering, deduplication, scoring, encoding and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they ignore all other
columns, regardless of name. Every row is treated as a document, even if its id is null or duplicated.
"""

from reelfit.session import register_pickle_by_value

register_pickle_by_value(__name__)
