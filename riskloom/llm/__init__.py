"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise,
null text is treated as empty, ids may be null or duplicated, and an output column overwrites an
input column of the same name. Nothing else in the library depends on this subpackage.
"""
