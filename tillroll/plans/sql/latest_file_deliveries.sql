SELECT file_id,
       file_name,
       CASE WHEN file_id = first_value(file_id) OVER latest THEN 'load'
            WHEN csv_text IS NOT DISTINCT FROM first_value(csv_text) OVER latest THEN 'duplicate'
            ELSE 'superseded' END AS decision,
       first_value(file_id) OVER latest AS current_file_id
FROM order_files
WINDOW latest AS (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC)
