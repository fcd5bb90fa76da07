WITH {errors}
SELECT run_id, epoch, phase, output_idx, count(*) AS n, avg(e * e) AS mse FROM errors GROUP BY ALL
