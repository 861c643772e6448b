WITH RECURSIVE moves AS (
    SELECT host, $host(redirect_url) AS other
    FROM sound_captures
    WHERE status IN ('301', '302', '303', '307', '308') AND other != host
), ties AS (
    SELECT DISTINCT unnest([host, other]) AS a, unnest([other, host]) AS b FROM moves
), reach AS (
    SELECT a AS host, a AS member FROM ties
    UNION
    SELECT host, b FROM reach JOIN ties ON a = member
)
SELECT host, min(member) AS group_host, count(*) AS group_size FROM reach GROUP BY host
