WITH named AS (
    SELECT *, lower(trim(team_name, ' ')) AS team,
        min(lap_duration) OVER (PARTITION BY session_key, lower(trim(team_name, ' ')), driver_number) AS car_best
    FROM ${timed_laps}
    WHERE trim(team_name, ' ') <> ''
)
SELECT session_key, team, count(*) AS timed_laps, count(DISTINCT driver_number) AS cars,
    min(lap_duration) AS best_duration, median(lap_duration) AS median_duration,
    median(lap_duration) / min(median(lap_duration)) OVER (PARTITION BY session_key) AS pace_ratio,
    CASE WHEN cars > 1 THEN max(car_best) - min(car_best) END AS teammate_gap
FROM named
GROUP BY session_key, team
