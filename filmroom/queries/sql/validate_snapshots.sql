WITH {snapshots}
SELECT run_id, epoch, n_missing, n_unexpected, n_misshapen, n_not_finite, sound FROM snapshots
