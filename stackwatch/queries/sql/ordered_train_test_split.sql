-- uses: numbered_failure_rows
SELECT run_id, run_time, row_index, split, label FROM numbered_failure_rows
