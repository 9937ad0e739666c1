-- uses: build_feature_table, pair_statistics
SELECT * EXCLUDE (label), label
FROM build_feature_table JOIN pair_statistics USING (pair_id)
WHERE label IS NOT NULL
