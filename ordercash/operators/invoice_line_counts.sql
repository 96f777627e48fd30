-- Each line with the number of lines of its document.
SELECT line_id, doc_id, count(*) OVER (PARTITION BY doc_id) AS doc_line_count FROM trade_line
