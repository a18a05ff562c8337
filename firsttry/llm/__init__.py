"""Prepare a text corpus for training language models.

A corpus is a table of documents with an integer ``doc_id`` and a ``text``. Both are nullable, and
duplicate rows and IDs are allowed. Each operator documents how it handles them. For all operators:

- Text is processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that annotate or
  filter documents pass them through, and an added column replaces an input column of the same name.

Nothing else in the library depends on this package.
"""
