"""Operators that prepare text for language-model training.

Every module holds one operator: a general function over a DataFrame with ``doc_id`` and ``text``
(or its own stated columns) and a job function ``(spark, data_dir)`` that applies it to a whole table.
Inputs are narrowed to the columns an operator needs, so extra columns never clash with its own.
A null text counts as an empty one unless a docstring says otherwise.
"""
