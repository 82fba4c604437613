"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``url`` and ``html`` columns. Unless an
operator documents otherwise:

- words are delimited by ASCII whitespace, and a null text has no words;
- texts are processed in full, without truncation;
- an empty input produces an empty result with the normal output schema;
- other input columns pass through, unless overwritten by an output column of the same name.
"""
