"""Operators that prepare text corpora for training language models.

The rest of the library does not import this package. All of its operators follow these conventions:

* A document table has the columns ``doc_id`` and ``text``, which together identify a document. Duplicate rows get
  identical results, one id with two texts is two documents, and a null id is treated like any other id.
* Null text is treated as empty. Text is never truncated. Words are delimited by ASCII whitespace.
* Empty input produces an empty result with the same output schema.
* When input rows are returned, extra columns pass through unchanged regardless of name, except that an output
  column overwrites an input column of the same name.
* Intermediate tables are written under ``spark.checkpoint.dir``; see ``hopline.plans.scratch``.
"""
