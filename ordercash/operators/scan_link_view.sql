-- Course links as (document, course) pairs, repeats kept.
SELECT doc_id, course_id FROM doc_link WHERE link_type = 'course'
