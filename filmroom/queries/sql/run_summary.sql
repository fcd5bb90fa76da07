WITH totals AS (
    SELECT run_id, count(*) FILTER (phase = 'val') AS epochs,
           greatest(max(acc) FILTER (phase = 'val' AND isfinite(acc)), 0) AS best_acc,
           coalesce(sum(elapsed_s) FILTER (isfinite(elapsed_s) AND elapsed_s >= 0), 0) AS total_s
    FROM (SELECT DISTINCT * FROM run_history) GROUP BY run_id
)
SELECT *, printf('%.0fm %.0fs', floor(total_s / 60), total_s % 60) AS duration FROM totals
