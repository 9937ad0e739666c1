-- uses: model_scores
SELECT event_date, pair_id, margin, risk, label FROM model_scores WHERE model_name = 'current'
