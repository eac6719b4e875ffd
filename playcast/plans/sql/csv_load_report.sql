-- Each export's lines by status.
-- uses: export_lines
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'bad_shape') AS bad_shape,
    count(*) FILTER (status = 'missing_id') AS missing_id,
    count(*) FILTER (status = 'bad_number') AS bad_number,
    count(*) FILTER (status = 'accepted') AS accepted
FROM export_lines
GROUP BY file_name
