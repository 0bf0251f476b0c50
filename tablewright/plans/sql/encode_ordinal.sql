-- Grade replaced by its rank among the sorted distinct grades.
WITH d AS (SELECT grade, row_number() OVER (ORDER BY grade) - 1 AS code
           FROM (SELECT DISTINCT grade FROM specimens WHERE grade IS NOT NULL))
SELECT s.row_index, CAST(d.code AS DOUBLE) AS grade FROM specimens s LEFT JOIN d ON s.grade = d.grade
