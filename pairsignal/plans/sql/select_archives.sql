SELECT line_no, url, file_name, left(file_name, 8) AS file_day
FROM (
    SELECT line_no,
           regexp_extract_all(line, '[^ \t\n\v\f\r]+')[-1] AS url,
           string_split(url, '/')[-1] AS file_name
    FROM feed_manifest
    WHERE contains(line, 'export.CSV.zip')
)
WHERE regexp_matches(file_name, '^[0-9]{8}') AND left(file_name, 8) >= '20240101'
