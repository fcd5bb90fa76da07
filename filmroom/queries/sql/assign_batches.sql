WITH {positions}
SELECT row_no, id_list, row_idx // 512 AS batch_no, (row_idx % 512)::INTEGER AS slot,
       (count(*) OVER (PARTITION BY id_list, row_idx // 512))::INTEGER AS batch_size
FROM placed_ids
