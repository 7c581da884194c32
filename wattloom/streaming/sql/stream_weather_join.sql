-- uses: hourly_loads weather_ingest
SELECT region, ts, load_mw, temperature, humidity, wind_speed
FROM hourly_loads LEFT JOIN grid_regions USING (region) LEFT JOIN weather_ingest USING (station_id, ts)
