"""Operators for preparing language-model training data.

Each module holds one operator on plain DataFrames and, at its end, the
function of ``(spark, data_dir)`` that applies it to a folder's tables.
Operators read only the columns named in their arguments, so further columns
never clash with theirs. Python tasks import this package, so it has to be
installed on the executors or shipped with ``--py-files``.
"""
