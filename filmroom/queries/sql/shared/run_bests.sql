run_bests AS (
    SELECT run_id,
           max(epoch) FILTER (phase = 'val') AS last_epoch,
           coalesce(first(epoch ORDER BY acc DESC, epoch) FILTER (phase = 'val' AND isfinite(acc) AND acc > 0), -1)
               AS best_epoch,
           coalesce(max(acc) FILTER (phase = 'val' AND isfinite(acc) AND acc > 0), 0) AS best_acc,
           first(epoch ORDER BY loss, epoch) FILTER (phase = 'val' AND isfinite(loss)) AS loss_epoch,
           min(loss) FILTER (phase = 'val' AND isfinite(loss)) AS best_loss
    FROM run_history GROUP BY run_id
)
