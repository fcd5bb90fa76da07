WITH {label_cells}
SELECT k, condition_name, count(y) AS n, avg(y) AS mean_label
FROM conditions LEFT JOIN labelled USING (k, condition_name) GROUP BY ALL
