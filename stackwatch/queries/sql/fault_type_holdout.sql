-- uses: numbered_failure_rows
WITH ranked AS (
    SELECT fault_type, (row_number() OVER (ORDER BY min(row_index)))::INT AS type_rank, count(*) OVER () AS n_types
    FROM numbered_failure_rows GROUP BY fault_type
)
SELECT run_id, run_time, fault_type, type_rank, if(type_rank <= 7 * n_types // 10, 'train', 'test') AS split
FROM numbered_failure_rows JOIN ranked USING (fault_type)
