-- The landed rows as written, every column of the landing layout.
SELECT city, country, latitude, longitude, time, extracted_at, temperature_2m, relative_humidity_2m,
       apparent_temperature, precipitation, wind_speed_10m, surface_pressure, cloud_cover, extracted_date
FROM bronze_readings
