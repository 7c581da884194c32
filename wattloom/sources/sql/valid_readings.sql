-- uses: timed_readings
SELECT * FROM timed_readings WHERE load_mw IS NOT NULL
