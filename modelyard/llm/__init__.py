"""Operators that turn a raw text corpus into training data for language models.

Filtering: ``quality``, ``licenses``, ``url_filter``. Deduplication: ``near_dedup``,
``substring_dedup``, ``suffix_dedup``. Dataset assembly: ``mixing``, ``fill_in_middle``.
Tokenization: ``bpe``, ``token_files``, ``alignment``. Search: ``neighbors``, ``inner_products``.
``queries`` runs each operator on its full input table, and ``documents`` defines their shared
edge-case handling.
"""
