-- Distinct (document, course) course links.
SELECT DISTINCT doc_id, course_id FROM doc_link WHERE link_type = 'course'
