WITH {run_bests}
SELECT run_id, last_epoch, best_epoch, best_acc, best_loss FROM run_bests WHERE last_epoch IS NOT NULL
