"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with its own interface and a ``run_*`` function
of (spark, folder) that applies it to the stored tables. Operators read only
the id and text columns they are given, whatever else a table holds. Unless a
docstring says otherwise a null text counts as empty, and ids are unique
numbers; a repeated row gets a result row of its own.
"""
