WITH {snapshots}, {run_bests},
stopped AS (
    SELECT run_id, planned_epochs, coalesce(last_epoch, -1) AS last_epoch
    FROM training_runs LEFT JOIN run_bests USING (run_id)
),
resumable AS (
    SELECT run_id, planned_epochs, last_epoch, max(epoch) FILTER (sound AND epoch <= last_epoch) AS resume_from
    FROM stopped LEFT JOIN snapshots USING (run_id) WHERE last_epoch < planned_epochs - 1 GROUP BY ALL
)
SELECT run_id, last_epoch, resume_from, coalesce(resume_from + 1, 0) AS next_epoch,
       planned_epochs - next_epoch AS epochs_left
FROM resumable
