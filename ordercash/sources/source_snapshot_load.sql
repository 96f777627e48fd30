-- Rows read, rejected for a NULL in a never-NULL column, and written, per source table.
SELECT 'trade_doc' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE created_at IS NULL OR doc_id IS NULL OR doc_type IS NULL OR reference IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (created_at IS NULL OR doc_id IS NULL OR doc_type IS NULL OR reference IS NULL)) AS rows_written FROM trade_doc
UNION ALL
SELECT 'trade_line' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE doc_id IS NULL OR line_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (doc_id IS NULL OR line_id IS NULL)) AS rows_written FROM trade_line
UNION ALL
SELECT 'instalment' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE instalment_id IS NULL OR order_line_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (instalment_id IS NULL OR order_line_id IS NULL)) AS rows_written FROM instalment
UNION ALL
SELECT 'attribute_value' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE attribute_id IS NULL OR entity_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (attribute_id IS NULL OR entity_id IS NULL)) AS rows_written FROM attribute_value
UNION ALL
SELECT 'doc_link' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE doc_id IS NULL OR link_type IS NULL OR linked_at IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (doc_id IS NULL OR link_type IS NULL OR linked_at IS NULL)) AS rows_written FROM doc_link
UNION ALL
SELECT 'party' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE party_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (party_id IS NULL)) AS rows_written FROM party
UNION ALL
SELECT 'org_unit' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE code IS NULL OR structure_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (code IS NULL OR structure_id IS NULL)) AS rows_written FROM org_unit
UNION ALL
SELECT 'product' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE code IS NULL OR product_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (code IS NULL OR product_id IS NULL)) AS rows_written FROM product
UNION ALL
SELECT 'family' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE code IS NULL OR family_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (code IS NULL OR family_id IS NULL)) AS rows_written FROM family
UNION ALL
SELECT 'course' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE course_id IS NULL OR reference IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (course_id IS NULL OR reference IS NULL)) AS rows_written FROM course
UNION ALL
SELECT 'place' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE code IS NULL OR place_id IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (code IS NULL OR place_id IS NULL)) AS rows_written FROM place
UNION ALL
SELECT 'code_list' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE code IS NULL OR code_id IS NULL OR label IS NULL OR list_name IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE NOT (code IS NULL OR code_id IS NULL OR label IS NULL OR list_name IS NULL)) AS rows_written FROM code_list
