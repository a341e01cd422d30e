"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, beside it, the job
that applies the operator to the ``documents`` table of a folder.  Nothing
outside this subpackage depends on it.
"""
