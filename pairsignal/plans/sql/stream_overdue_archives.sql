-- uses: select_archives
WITH stamped AS (
    SELECT DISTINCT url, try_strptime(left(file_name, 14), '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' AS stamped_at
    FROM select_archives
    WHERE regexp_matches(file_name, '^[0-9]{14}')
)
SELECT url, stamped_at,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN http_status = 200 THEN 'late' ELSE 'failed' END AS state,
       CASE WHEN http_status = 200 THEN (epoch_us(fetched_at) - epoch_us(stamped_at)) // 1000000 END AS delay_seconds
FROM stamped LEFT JOIN feed_archives USING (url)
WHERE stamped_at IS NOT NULL
  AND NOT coalesce(http_status = 200 AND fetched_at <= stamped_at + INTERVAL 1 HOUR, false)
