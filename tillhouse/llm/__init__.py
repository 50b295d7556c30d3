"""Operators for preparing LLM training data. The rest of the library does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless a docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- functions named ``with_...`` preserve all rows and columns, including duplicate rows and null ids,
  and their output columns overwrite existing columns of the same name;
- all other functions read only the columns they name, so extra columns cannot cause name collisions.
"""
