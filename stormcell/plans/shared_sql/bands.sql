bands (band_from_mm, least_mm, below_mm, probability, base_minutes) AS (
    VALUES
        (0, '-inf'::DOUBLE, 20::DOUBLE, 0.005::DOUBLE, 20),
        (20, 20, 30, 0.15, 45),
        (30, 30, 50, 0.40, 90),
        -- NaN sorts above infinity, which therefore falls into this band too.
        (50, 50, 'nan'::DOUBLE, 0.70, 180)
)
