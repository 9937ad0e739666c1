-- uses: select_archives
WITH lines AS (
    SELECT line_no, url,
           regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS tokens,
           len(tokens) = 3
               AND regexp_full_match(tokens[1], '[0-9]{1,18}')
               AND regexp_full_match(tokens[2], '[0-9a-fA-F]{32}') AS is_complete
    FROM select_archives JOIN feed_manifest USING (line_no)
)
SELECT line_no, url,
       CASE WHEN is_complete THEN tokens[1]::BIGINT END AS listed_size,
       CASE WHEN is_complete THEN lower(tokens[2]) END AS listed_md5,
       CASE WHEN http_status = 200 THEN octet_length(content) END AS actual_size,
       CASE WHEN http_status = 200 THEN md5(content) END AS actual_md5,
       CASE WHEN actual_size IS NULL THEN 'not_fetched'
            WHEN NOT is_complete THEN 'unverifiable'
            WHEN actual_size <> listed_size THEN 'wrong_size'
            WHEN actual_md5 <> listed_md5 THEN 'wrong_checksum'
            ELSE 'match' END AS verdict
FROM lines LEFT JOIN feed_archives USING (url)
