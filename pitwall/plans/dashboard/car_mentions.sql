WITH mention AS (
    SELECT *, unnest(regexp_extract_all(message, '(?i)\b(CAR +\d+|CARS +\d+((, *| +AND +)\d+)*)')) AS words
    FROM stored_control
),
named AS (SELECT *, try_cast(unnest(regexp_extract_all(words, '\d+')) AS INT) AS driver_number FROM mention)
SELECT named.id, named.session_key, named.driver_number, date, category, flag, lap_number, position,
    coalesce(name_acronym, (
        SELECT arg_max(own.name_acronym, own.lap_number) FROM stored_laps AS own
        WHERE own.session_key = named.session_key AND own.driver_number = named.driver_number
    )) AS name_acronym
FROM named
LEFT JOIN stored_laps AS lap
    ON named.session_key = lap.session_key AND named.driver_number = lap.driver_number AND date_start <= date
WHERE named.driver_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY named.id, named.driver_number ORDER BY date_start DESC, lap.id DESC) = 1
