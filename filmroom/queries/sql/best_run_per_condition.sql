SELECT coalesce(condition_k, -1) AS k, count(DISTINCT run_id) OVER (PARTITION BY k) AS runs, run_id, epoch, acc,
       if(isfinite(loss), loss, NULL) AS loss
FROM run_history JOIN training_runs USING (run_id)
WHERE phase = 'val' AND isfinite(acc) AND acc > 0
QUALIFY row_number() OVER (PARTITION BY k ORDER BY acc DESC, run_id, epoch) = 1
