-- uses: numbered_failure_rows
SELECT fold, run_id, run_time, row_index,
    if(row_index < train_rows - (4 - fold) * (train_rows // 4), 'train', 'validation') AS fold_role
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM numbered_failure_rows)
WHERE row_index < train_rows - (3 - fold) * (train_rows // 4)
