"""Prepare text corpora for language model training.

Every operator takes a DataFrame of documents with the columns `doc_id` and `text`. Unless its
docstring says otherwise:

- each input row produces one output row, so duplicates are kept and empty input gives empty output;
- null text is treated as an empty string, and texts are never truncated;
- `doc_id` is passed through, so it may be null or non-unique;
- extra columns are preserved, unless overwritten by a result column of the same name.
"""
