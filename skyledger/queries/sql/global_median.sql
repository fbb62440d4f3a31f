SELECT measure AS column_name, median(value) AS median_value
FROM measure_names LEFT JOIN measure_cells USING (measure)
GROUP BY measure
