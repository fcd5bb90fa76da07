WITH {snapshots}, {improving},
train_losses AS (
    SELECT DISTINCT run_id, epoch, loss AS train_loss FROM run_history WHERE phase = 'train' AND isfinite(loss)
)
SELECT run_id, epoch, strftime(started_at, '%m_%d_%Y_%H:%M:%S') AS run_stamp,
       printf('epoch_%d-val_%.6f-train_%s', epoch, val_loss, coalesce(printf('%.6f', train_loss), 'nan')) AS label,
       coalesce(sound, false) AS stored
FROM improving JOIN training_runs USING (run_id)
LEFT JOIN train_losses USING (run_id, epoch) LEFT JOIN snapshots USING (run_id, epoch)
