"""Prepare text corpora for language-model training: filter, deduplicate, score and tokenize.

Operators take a DataFrame with a ``text`` column (and ``doc_id``, where documents are compared)
and return one row per input row with their result columns added. A result column replaces an
input column of the same name; all other columns pass through.
"""
