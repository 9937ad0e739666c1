-- uses: build_feature_table
SELECT row_number() OVER (ORDER BY event_date, pair_id) AS row_no, * FROM build_feature_table
