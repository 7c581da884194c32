SELECT DISTINCT try_cast(trim(date_text) AS DATE) AS holiday
FROM holidays
WHERE regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *') AND year(holiday) > 0
