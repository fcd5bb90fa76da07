improving AS (
    SELECT run_id, epoch, loss AS val_loss,
           least(1e9, min(loss) OVER (PARTITION BY run_id ORDER BY epoch
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_best
    FROM (SELECT DISTINCT run_id, epoch, loss FROM run_history WHERE phase = 'val' AND isfinite(loss))
    QUALIFY val_loss < previous_best
)
