"""Preparing text corpora for language-model training: de-duplication, quality, licences, tokens and mixing.

Nothing outside this package imports it.  ``jobs`` holds the ready-made jobs
over the tables of a corpus folder; the other modules hold the operators.
"""
