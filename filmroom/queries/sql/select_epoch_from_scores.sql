WITH {epoch_sums},
measured AS (
    SELECT run_id, epoch, if(phase = 'val', losses / n, NULL) AS loss, if(phase = 'val', hits / cells, NULL) AS acc
    FROM epoch_sums
)
SELECT run_id,
       coalesce(first(epoch ORDER BY acc DESC, epoch) FILTER (acc > 0), -1) AS best_epoch,
       coalesce(max(acc), 0) AS best_acc,
       first(loss ORDER BY acc DESC, epoch) FILTER (acc > 0) AS loss_at_best,
       first(epoch ORDER BY loss, epoch) FILTER (loss IS NOT NULL) AS loss_epoch,
       min(loss) AS best_loss
FROM measured GROUP BY run_id
