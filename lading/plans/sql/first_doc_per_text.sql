-- The lowest doc_id of each distinct exact text (null text as one key).
SELECT doc_id FROM ({dedup_by_expression})
