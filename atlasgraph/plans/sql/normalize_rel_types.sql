SELECT rel_type,
       CASE WHEN rel_type LIKE '%same%' OR rel_type LIKE '%similar%' THEN 'same'
            ELSE replace(rel_type, '_of', '') END AS label,
       count(*) AS n
FROM icij_relationships GROUP BY rel_type
