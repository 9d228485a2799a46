"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

All operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and text is never truncated.
* Rows with a null ID are dropped, because results cannot be attributed to them.
* Each operator reads only the columns it documents, so other columns may have any name.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties, duplicate rows and nulls in its other columns.
"""

from larder.operators.shipping import register_module_by_value

register_module_by_value(__name__)
