"""Operators that prepare a text corpus for training language models.

Operators take ``documents`` as a DataFrame with ``doc_id`` and ``text``. Each reads only the columns it specifies, so
extra columns have no effect, regardless of their names. Rows with the same ``doc_id`` are duplicates of one document.
Each module ends with a job that takes ``(spark, data_dir)`` and applies the operator to a directory of tables.

Nothing else in the library depends on this package.
"""
