-- Each family with its parent family, one step up.
SELECT f.family_id, f.code, f.label, f.parent_id, p.code AS parent_code, p.label AS parent_label
FROM family f LEFT JOIN family p ON p.family_id = f.parent_id
