-- Files that repeat an earlier delivery with the same name and body.
WITH r AS (SELECT file_id, file_name, received_at,
                  first_value(file_id) OVER (PARTITION BY file_name, body ORDER BY received_at, file_id) AS first_file_id,
                  first_value(received_at) OVER (PARTITION BY file_name, body ORDER BY received_at, file_id) AS first_received
           FROM landing_files)
SELECT file_id, first_file_id, file_name,
       CAST(floor(epoch_us(received_at) / 1000000.0 - epoch_us(first_received) / 1000000.0) AS BIGINT) AS delay_seconds
FROM r WHERE file_id <> first_file_id
