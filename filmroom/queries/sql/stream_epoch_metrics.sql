WITH {epoch_sums}
SELECT run_id, epoch, phase, n, skipped, losses / n AS loss, hits / cells AS acc FROM epoch_sums
