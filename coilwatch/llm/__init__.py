"""Prepare a text corpus for language model training: filtering, deduplication, scoring, mixing and packing.

Operators accept any DataFrame with an integer `doc_id` and a `text` column; some also read `lang` and `source`. They
share the following conventions, and each documents how it handles other edge cases:

* Words are delimited by ASCII whitespace, and null text is treated as empty.
* Text is never truncated, regardless of length.
* Other columns are never read. If a pass-through column has the same name as an output column, it is overwritten.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
