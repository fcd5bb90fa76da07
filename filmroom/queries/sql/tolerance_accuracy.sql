WITH {errors}
SELECT run_id, epoch, phase, output_idx, count(*) AS n, count(*) FILTER (abs(e) < 0.02::DOUBLE) AS hits,
       hits / n AS acc
FROM errors GROUP BY run_id, epoch, phase, output_idx
