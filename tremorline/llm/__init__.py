"""Prepare text corpora for training language models.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Either column may
contain nulls or duplicates: a document is identified by the composite key of both (see
:func:`tables.row_key`). Other columns are ignored or passed through, and any that share a name
with an output column are overwritten.

Nothing else in the library depends on this subpackage.
"""
