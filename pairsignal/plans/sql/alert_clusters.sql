-- uses: score_history, clean_events
WITH RECURSIVE links AS (
    SELECT event_date, actor, partner, risk
    FROM score_history
    JOIN (
        SELECT DISTINCT pair_id, unnest([actor1, actor2]) AS actor, unnest([actor2, actor1]) AS partner
        FROM clean_events
    ) USING (pair_id)
    WHERE risk >= 0.35
),
reachable AS (
    SELECT event_date, actor, partner FROM links
    UNION
    SELECT reachable.event_date, reachable.actor, links.partner
    FROM reachable JOIN links ON links.event_date = reachable.event_date AND links.actor = reachable.partner
),
members AS (SELECT event_date, actor, min(partner) AS cluster_id FROM reachable GROUP BY event_date, actor),
clusters AS (
    SELECT event_date, cluster_id, count(DISTINCT actor) AS n_actors, count(*) // 2 AS n_links, max(risk) AS top_risk
    FROM members JOIN links USING (event_date, actor)
    GROUP BY event_date, cluster_id
)
SELECT * FROM members JOIN clusters USING (event_date, cluster_id)
