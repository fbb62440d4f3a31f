-- Wind classes with the highest speed, in km/h, that each includes.
SELECT label, up_to::DOUBLE AS up_to
FROM (VALUES
    ('Calm', 5.4), ('Light Air', 11.9), ('Light Breeze', 19.4), ('Gentle Breeze', 28.4),
    ('Moderate Breeze', 38.5), ('Fresh Breeze', 49.7), ('Strong Breeze', 61.6),
    ('Near Gale', 74.5), ('Gale', 87.8), ('Strong Gale', 102.2), ('Storm', 117.4),
    ('Violent Storm', 'inf'::DOUBLE)
) AS classes(label, up_to)
