"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames; ``salesdeck.llm.jobs``
applies them to the landed ``documents``, ``benchmark``, ``labels`` and
``conversations`` tables.
"""
