"""Text corpus preprocessing for language model training.

The operators deduplicate and filter text, mix sources, tokenize, format conversations and search
embeddings. They share these terms and conventions:

- A table of **documents** has an integer `doc_id` and a `text`. Other columns may have any name.
- A **word** is a sequence of characters other than space, tab, line feed, vertical tab, form feed
  and carriage return. Null text is treated as an empty string.
- Every row is a document, even if its `doc_id` is null or the row is a duplicate.
- Reports have one row per document. Functions named `drop_*` preserve the input columns.
"""
