{errors},
row_losses AS (
    SELECT run_id, epoch, phase, sample_no, avg(e * e) AS loss, count(*) AS cells,
           count(*) FILTER (abs(e) < 0.02::DOUBLE) AS hits
    FROM errors GROUP BY ALL
),
epoch_sums AS (
    SELECT run_id, epoch, phase, count(*) FILTER (usable) AS n, count(*) FILTER (NOT usable) AS skipped,
           sum(loss) AS losses, sum(hits)::DOUBLE AS hits, sum(cells)::DOUBLE AS cells
    FROM logged LEFT JOIN row_losses USING (run_id, epoch, phase, sample_no) GROUP BY ALL
)
