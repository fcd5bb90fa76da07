WITH {label_cells}
SELECT k, condition_name,
       count(row_no) FILTER (path IS NULL) AS n_no_path,
       count(path) FILTER (y = 1) AS n_present,
       count(path) FILTER (y = 0) AS n_uncertain,
       count(path) FILTER (y = -1) AS n_absent,
       count(path) FILTER (y IS NULL) AS n_missing,
       count(path) FILTER (y NOT IN (1, 0, -1)) AS n_invalid
FROM conditions LEFT JOIN label_cells USING (k, condition_name) GROUP BY ALL
