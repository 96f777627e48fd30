-- One course per document: the smallest linked id, NULL when any link has a NULL id.
WITH pick AS (
    SELECT doc_id, CASE WHEN count(*) = count(course_id) THEN min(course_id) END AS course_id
    FROM doc_link WHERE link_type = 'course' GROUP BY doc_id
)
SELECT p.doc_id, p.course_id, c.reference AS ACTION, c.title AS LIB_ACTION, m.label AS MODALITE_APP,
       l.code AS CODE_LIEU_ACTION, l.label AS LIEU_ACTION
FROM pick p
LEFT JOIN course c ON c.course_id = p.course_id
LEFT JOIN code_list m ON m.code_id = c.mode_id
LEFT JOIN place l ON l.place_id = c.place_id
