WITH {run_bests}
SELECT run_id, best_epoch, best_acc, loss_epoch, best_loss FROM run_bests
