"""Operators that turn a corpus of documents into training data for language models.

Extraction: ``main_text``. Filtering: ``toxicity`` and ``language_id``. Deduplication:
``exact_dedup``, ``line_dedup``, ``simhash``, ``substring_dedup`` and ``embedding_dedup``. Search:
``lexical_search``. Output: ``mixing``, ``packing``, ``token_store`` and ``manifest``. ``queries``
applies them to the tables in a data directory.

Nothing else in the library imports this package.
"""
