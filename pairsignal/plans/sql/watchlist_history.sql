-- uses: score_history
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY event_date ORDER BY risk DESC, pair_id))::INT AS risk_rank
    FROM score_history
),
stays AS (
    SELECT *, count(*) FILTER (risk_rank > 20) OVER (PARTITION BY pair_id ORDER BY event_date) AS days_off
    FROM ranked
)
SELECT event_date, pair_id, risk_rank, risk,
       lag(risk_rank) OVER stay AS previous_rank,
       (row_number() OVER stay)::INT AS days_listed,
       label
FROM stays
WHERE risk_rank <= 20
WINDOW stay AS (PARTITION BY pair_id, days_off ORDER BY event_date)
