"""Text preprocessing for language model training: filtering, deduplication, redaction, mixing and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
or ``source``. The following rules apply to all operators, in addition to those in their own docstrings:

* Null text is treated as an empty string, and text is always processed in full.
* IDs may be null or duplicated. Every input row is evaluated, and null IDs rank last when IDs are compared.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, regardless of their names. Filters pass them through unchanged.
"""
