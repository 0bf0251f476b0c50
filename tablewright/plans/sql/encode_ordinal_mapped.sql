-- Grade mapped low=0, medium=1, high=2, anything else -1.
SELECT row_index, CAST(CASE grade WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 ELSE -1 END AS BIGINT)
       AS grade FROM specimens
