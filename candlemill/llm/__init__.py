"""Text preprocessing for LLM training: filtering, deduplication, search and packing.

Document operators take a DataFrame with ``doc_id`` (long) and ``text`` columns. Unless documented
otherwise, they return every input row with output columns added. Other columns pass through
unchanged, except that an output column overwrites any input column with the same name.
"""

from candlemill.operators.shipping import register_module_by_value

register_module_by_value(__name__)
