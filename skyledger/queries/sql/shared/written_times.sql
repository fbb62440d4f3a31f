-- Every time text in use that is well formed, with its local clock and its UTC instant.
WITH split AS (
    SELECT
        formatted_date,
        regexp_extract(
            formatted_date,
            '^ *(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?)'
                || '(?: ?(?:Z|([+-])(\d\d):?([0-5]\d)))? *$',
            ['date', 'time', 'sign', 'hours', 'minutes']
        ) AS part
    FROM (
        SELECT formatted_date FROM weather_readings
        UNION SELECT formatted_date FROM weather_revisions
    )
),
parts AS (
    SELECT
        formatted_date,
        try_cast(part.date || ' ' || part.time AS TIMESTAMP) AS clock,
        coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0)
            * if(part.sign = '-', -1, 1) AS offset_minutes
    FROM split
)
SELECT *, clock - to_minutes(offset_minutes) AS instant
FROM parts
WHERE year(clock) >= 1 AND abs(offset_minutes) <= 18 * 60
