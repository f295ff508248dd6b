"""Text-corpus preparation for language-model training: formatting, filtering, deduplication, mixing, scoring.

Operators take DataFrames with the documents' columns (``doc_id``, ``text`` and, where named, ``source`` or
``lang``) and ignore every other column. ``jobs`` holds one function of (spark, table folder) per job.
"""
