WITH {label_cells}
SELECT k, condition_name, count(*) AS n, avg(y) AS mean_label FROM labelled GROUP BY ALL
