-- Instalments per invoice link; unlinked ones form one group.
SELECT invoice_line_id, count(*) AS instalments, count(amount) AS with_amount
FROM instalment GROUP BY invoice_line_id
