-- Order header fields under their report names.
SELECT doc_id AS order_id, reference AS REF_COMMANDE, version AS VERSION, subject AS LIB_COMMANDE,
       internal_ref AS REF_INT, external_ref AS REF_EXT, total AS MONTANT_TOTAL
FROM trade_doc WHERE doc_type = 1400002
