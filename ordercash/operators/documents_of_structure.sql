-- Documents of one unit, or all documents when the unit is NULL.
SELECT doc_id, doc_type, structure_id FROM trade_doc
WHERE ${structure_id} IS NULL OR structure_id = ${structure_id}
