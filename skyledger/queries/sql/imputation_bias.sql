SELECT
    strftime(instant, '%Y-%m') AS month,
    measure,
    count(value) AS observed,
    count(*) - count(value) AS missing_count,
    avg(value) AS observed_mean,
    avg(coalesce(value, fill)) AS filled_mean
FROM measure_cells
JOIN (SELECT measure, median(value) AS fill FROM measure_cells GROUP BY ALL) USING (measure)
WHERE instant IS NOT NULL
GROUP BY ALL
