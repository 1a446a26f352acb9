"""Preparation of language-model training data from document tables.

Each module holds one operator with a general interface and a job that applies
it to a folder of input tables.  Nothing else in the library imports this
subpackage.
"""
