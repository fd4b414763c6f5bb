"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with ``doc_id`` and ``text``, read only the columns they specify, and leave the rest untouched.
"""
