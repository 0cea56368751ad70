"""Operators that prepare a text corpus for language model training.

Document operators take a DataFrame with an integer `doc_id` and a `text` column. Annotation
operators preserve all input rows and columns, including duplicate rows. A result column overwrites
an input column of the same name; no other column names are reserved.

Nothing else in the library depends on this package.
"""
