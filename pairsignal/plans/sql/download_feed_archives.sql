-- uses: select_archives
SELECT url, http_status, octet_length(content) AS n_bytes, md5(content) AS md5
FROM (SELECT DISTINCT url FROM select_archives) LEFT JOIN feed_archives USING (url)
