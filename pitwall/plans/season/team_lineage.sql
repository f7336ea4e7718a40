WITH RECURSIVE named AS (
    SELECT ingest_seq, lower(trim(team_name, ' ')) AS team,
        nullif(regexp_replace(lower(trim(team_colour, ' ')), '^#', ''), '') AS colour
    FROM drivers
    WHERE trim(team_name, ' ') <> ''
),
liveries AS (SELECT DISTINCT team, colour FROM named),
connected(team, other) AS (
    SELECT DISTINCT team, team FROM liveries
    UNION
    SELECT connected.team, onward.team
    FROM connected JOIN liveries AS own ON own.team = connected.other JOIN liveries AS onward USING (colour)
)
SELECT connected.team, arg_min(named.team, ingest_seq) AS lineage, count(DISTINCT named.team) AS lineage_teams,
    count(DISTINCT colour) AS lineage_colours, count(*) FILTER (named.team = connected.team) AS records
FROM connected JOIN named ON named.team = connected.other
GROUP BY connected.team
