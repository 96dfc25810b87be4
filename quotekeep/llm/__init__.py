"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. Documents have an integer ``doc_id`` and a ``text`` column; other
columns pass through, unless an output column of the same name overwrites them. ``queries`` applies
the operators to the tables in a data folder. Nothing else in the library depends on this package.
"""
