-- Corrected lines with the count and signed total of their credit lines.
SELECT l.line_id, l.doc_id, l.total, count(*) AS credit_lines, sum(c.total) AS credit_total
FROM trade_line c JOIN trade_line l ON l.line_id = c.source_line_id
GROUP BY l.line_id, l.doc_id, l.total
