-- The dates on which each service runs: its weekly patterns and added dates, less the removed ones.
WITH dates AS (
    SELECT text, try_strptime(trim(text, ' '), '%Y%m%d')::DATE AS day
    FROM (SELECT start_date AS text FROM calendar UNION SELECT end_date FROM calendar
          UNION SELECT exception_date FROM calendar_dates)
    WHERE regexp_full_match(text, ' *(19|[2-9][0-9])[0-9]{6} *')
), periods AS (
    SELECT calendar.*, unnest(generate_series(first.day, last.day, INTERVAL 1 DAY))::DATE AS service_date
    FROM calendar JOIN dates first ON first.text = start_date JOIN dates last ON last.text = end_date
), exceptions AS (
    SELECT * FROM calendar_dates JOIN dates ON text = exception_date WHERE day IS NOT NULL
)
SELECT * FROM (
    SELECT feed_id, service_id, service_date FROM periods
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
    UNION SELECT feed_id, service_id, day FROM exceptions WHERE exception_type = 1
    EXCEPT SELECT feed_id, service_id, day FROM exceptions WHERE exception_type = 2
)
WHERE service_id IS NOT NULL
