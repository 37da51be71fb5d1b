-- Protected-attribute tags of catalogued column names: longest keyword, ties alphabetical.
WITH keywords(k) AS (VALUES ('age'), ('caste'), ('color'), ('colour'), ('diagnosis'), ('disability'), ('ethnic'), ('ethnicity'), ('gender'), ('marital'), ('nation'), ('nationality'), ('orientation'), ('pregnant'), ('race'), ('religion'), ('salary'), ('sex')),
hits AS (
    SELECT c.catalog_id, k.k,
           row_number() OVER (PARTITION BY c.catalog_id ORDER BY length(k.k) DESC, k.k) AS r
    FROM column_catalog c JOIN keywords k ON contains(lower(c.column_name), k.k)
)
SELECT c.catalog_id, c.dataset, c.column_name, h.k IS NOT NULL AS sensitive, h.k AS matched_keyword,
       CASE WHEN h.k IS NULL THEN 'Standard feature — no protected-attribute match.'
            ELSE '''' || c.column_name || ''' matches protected attribute ''' || h.k || '''. Bias here may have legal/ethical implications.' END
           AS sensitive_reason
FROM column_catalog c LEFT JOIN hits h ON h.catalog_id = c.catalog_id AND h.r = 1
