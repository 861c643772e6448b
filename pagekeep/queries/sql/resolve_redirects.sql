WITH RECURSIVE steps AS (
    SELECT page, min($page(redirect_url)) AS target
    FROM (SELECT * FROM sound_captures QUALIFY moment = max(moment) OVER (PARTITION BY page))
    WHERE status IN ('301', '302', '303', '307', '308') AND $page(redirect_url) != page
    GROUP BY page
), walks AS (
    SELECT page, target, [page] AS passed FROM steps
    UNION ALL
    SELECT w.page, s.target, list_append(passed, s.page)
    FROM walks w JOIN steps s ON s.page = w.target
    WHERE NOT list_contains(passed, s.page)
), ends AS (
    SELECT page, target AS final_page, len(passed) AS hops FROM walks WHERE target NOT IN (SELECT page FROM steps)
)
SELECT page, final_page, hops,
       CASE WHEN final_page IS NULL THEN 'loop' WHEN final_page IN (SELECT page FROM sound_captures) THEN 'captured'
            ELSE 'uncaptured' END AS outcome
FROM steps LEFT JOIN ends USING (page)
