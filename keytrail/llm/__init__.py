"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that return input
rows preserve all input columns, regardless of name, except that a result column overwrites one of the same name.
"""
