"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with a ``text`` column, plus a ``doc_id`` where documents are compared or
ordered. Operators that annotate rows preserve all other columns, but overwrite any input column
with the same name as an output column. Nothing else in the library depends on this package.
"""
