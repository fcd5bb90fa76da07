WITH {snapshots}, {run_bests},
chosen AS (
    SELECT run_id, coalesce(best_epoch, -1) AS epoch FROM training_runs LEFT JOIN run_bests USING (run_id)
)
SELECT run_id, epoch AS best_epoch,
       CASE WHEN sound THEN 'restored' WHEN NOT sound THEN 'unsound' ELSE 'absent' END AS status,
       if(sound, weight, NULL) AS weights, if(sound, bias, NULL) AS bias
FROM chosen LEFT JOIN snapshots USING (run_id, epoch)
