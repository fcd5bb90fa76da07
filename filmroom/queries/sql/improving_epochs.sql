WITH {improving}
SELECT run_id, epoch, val_loss, previous_best FROM improving
