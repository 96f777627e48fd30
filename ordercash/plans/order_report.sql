-- The yearly order report, stated row by row: every
-- order joined to every family link and every attribute row, then grouped on
-- the order and the visible values, summing the ledger rows joined to it.
-- Parameters: the list of years; a condition choosing the orders; a condition
-- choosing the ledger rows an order's unit sees; extra leading columns.
WITH ledger AS (${ledger}),
years AS (SELECT unnest(${years}) AS y),
typed AS (
    SELECT entity_id, attribute_id, value,
           CASE WHEN tv = '' THEN TIMESTAMP '1900-01-01 00:00:00'
                WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4}') THEN try_strptime(tv, '%d/%m/%Y')
                WHEN regexp_full_match(tv, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%d/%m/%Y %H:%M:%S')
                WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2}') THEN try_strptime(tv, '%Y-%m-%d')
                WHEN regexp_full_match(tv, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(tv, '\d{8}') THEN try_strptime(tv, '%Y%m%d')
                WHEN regexp_full_match(tv, '\d{8} \d{2}:\d{2}:\d{2}') THEN try_strptime(tv, '%Y%m%d %H:%M:%S')
           END AS d,
           CASE WHEN regexp_full_match(replace(tv, ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN TRY_CAST(round(TRY_CAST(replace(tv, ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS amt,
           CASE WHEN regexp_full_match(tv, '\d+') THEN TRY_CAST(tv AS BIGINT) END AS dom_id
    FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv
          FROM attribute_value WHERE attribute_id IN (33, 34, 35, 43))
),
links AS (
    SELECT product_id, code, theme_id,
           unnest(CASE WHEN family_ids IS NULL OR len(family_ids) = 0 THEN [NULL::BIGINT] ELSE family_ids END) AS family_id
    FROM product
),
cls AS (
    SELECT l.product_id, l.code AS product_code, th.code AS theme_code, th.label AS theme_label,
           fm.code AS fam_code, fm.label AS fam_label, f.code AS ss_code, f.label AS ss_label
    FROM links l
    LEFT JOIN family f ON f.family_id = l.family_id
    LEFT JOIN family fm ON fm.family_id = f.parent_id
    LEFT JOIN code_list th ON th.code_id = l.theme_id
),
pp AS (
    SELECT p.party_id,
           CASE WHEN p.company IS NULL OR struct_extract(p.company, 'siret') IS NULL THEN '5'
                ELSE cl.code || ' - ' || cl.label END AS cat,
           coalesce(struct_extract(p.company, 'siret'), '') AS siret,
           coalesce(struct_extract(p.company, 'name'), struct_extract(p.person, 'name')) AS nom,
           struct_extract(p.person, 'name') AS person_name
    FROM party p
    LEFT JOIN code_list cl ON cl.code_id = struct_extract(p.company, 'category_id')
),
course_pick AS (
    SELECT doc_id, CASE WHEN count(*) = count(course_id) THEN min(course_id) END AS course_id
    FROM doc_link WHERE link_type = 'course' GROUP BY doc_id
),
enrol AS (
    SELECT doc_id, count(*) AS n FROM doc_link WHERE link_type = 'enrolment' GROUP BY doc_id
),
joined AS (
    SELECT cde.doc_id, ou.code AS code_structure, cls.*, c.reference AS action, c.title AS lib_action,
           mode.label AS modalite, lieu.code AS lieu_code, lieu.label AS lieu_label,
           coalesce(en.n, 0) AS nb_ins, cde.reference, cde.version, cde.subject, st.label AS etat,
           cde.internal_ref, cde.external_ref, au.person_name AS auteur,
           a34.value AS v34, a34.d AS date_deb, a35.value AS v35, a35.d AS date_fin,
           served.cat AS client_cat, served.siret AS client_siret, served.nom AS client_nom,
           CASE WHEN cde.billed_id <> cde.served_id THEN 'Oui' ELSE 'Non' END AS subro,
           billed.cat AS tiers_cat, billed.siret AS tiers_siret, billed.nom AS tiers_nom,
           a43.value AS v43, a43.amt AS montant_marche, dom.text1 AS domaine, cde.total,
           l.scheduled, l.invoiced, l.paid, yr.y AS fiscal_year, cde.structure_id AS order_structure_id
    FROM trade_doc cde
    CROSS JOIN years yr
    JOIN cls ON cls.product_id = cde.product_id
    JOIN pp served ON served.party_id = cde.served_id
    JOIN pp billed ON billed.party_id = cde.billed_id
    LEFT JOIN pp au ON au.party_id = cde.author_id
    LEFT JOIN org_unit ou ON ou.structure_id = cde.structure_id
    LEFT JOIN code_list st ON st.code_id = cde.status_id
    LEFT JOIN course_pick cp ON cp.doc_id = cde.doc_id
    LEFT JOIN course c ON c.course_id = cp.course_id
    LEFT JOIN code_list mode ON mode.code_id = c.mode_id
    LEFT JOIN place lieu ON lieu.place_id = c.place_id
    LEFT JOIN enrol en ON en.doc_id = cde.doc_id
    LEFT JOIN typed a34 ON a34.entity_id = cde.doc_id AND a34.attribute_id = 34
    LEFT JOIN typed a35 ON a35.entity_id = cde.doc_id AND a35.attribute_id = 35
    LEFT JOIN typed a43 ON a43.entity_id = cde.doc_id AND a43.attribute_id = 43
    LEFT JOIN typed a33 ON a33.entity_id = cde.doc_id AND a33.attribute_id = 33
    LEFT JOIN code_list dom ON dom.code_id = a33.dom_id
    LEFT JOIN ledger l ON l.order_id = cde.doc_id AND l.fiscal_year = yr.y AND ${ledger_match}
    WHERE cde.doc_type = 1400002 AND cde.disabled = 0
      AND cde.status_id IS NOT NULL AND cde.status_id NOT IN (1400029, 1405149)
      AND ${order_scope}
      AND yr.y BETWEEN year(a34.d) AND year(a35.d)
)
SELECT ${extra_columns} any_value(code_structure) AS CODE_STRUCTURE, CAST(fiscal_year AS VARCHAR) AS ANNEE,
       fam_code AS CODE_FAMILLE, fam_label AS LIB_FAMILLE, ss_code AS CODE_SS_FAM, ss_label AS LIB_SS_FAMILLE,
       any_value(product_code) AS CODE_PRODUIT, any_value(theme_code) AS CODE_TYPOLOGIE_PRODUIT,
       any_value(theme_label) AS TYPOLOGIE_PRODUIT, any_value(action) AS ACTION, any_value(lib_action) AS LIB_ACTION,
       any_value(modalite) AS MODALITE_APP, any_value(lieu_code) AS CODE_LIEU_ACTION,
       any_value(lieu_label) AS LIEU_ACTION, any_value(nb_ins) AS NB_INS, any_value(reference) AS REF_COMMANDE,
       any_value(version) AS VERSION, any_value(subject) AS LIB_COMMANDE, any_value(etat) AS ETAT_COMMANDE,
       any_value(internal_ref) AS REF_INT, any_value(external_ref) AS REF_EXT, any_value(auteur) AS AUTEUR,
       any_value(date_deb) AS DATE_DEB, any_value(date_fin) AS DATE_FIN,
       any_value(client_cat) AS CLIENT_CAT, any_value(client_siret) AS CLIENT_SIRET,
       any_value(client_nom) AS CLIENT_NOM, any_value(subro) AS SUBRO, any_value(tiers_cat) AS TIERS_CAT,
       any_value(tiers_siret) AS TIERS_SIRET, any_value(tiers_nom) AS TIERS_NOM,
       any_value(montant_marche) AS MONTANT_MARCHE, domaine AS DOMAINE_ACT, any_value(total) AS MONTANT_TOTAL,
       CAST(sum(scheduled) AS DECIMAL(38,6)) AS MONTANT_ECH_EX,
       CAST(sum(invoiced) AS DECIMAL(38,6)) AS MONTANT_FACTURE_EX,
       CAST(sum(paid) AS DECIMAL(38,6)) AS MONTANT_REGLE_EX
FROM joined
GROUP BY fiscal_year, doc_id, fam_code, fam_label, ss_code, ss_label, v34, v35, v43, domaine
ORDER BY CODE_PRODUIT NULLS FIRST, REF_COMMANDE NULLS FIRST
