WITH e AS (SELECT *, _loaded_at::DATE AS load_date, coalesce(event_timestamp <= _loaded_at, false) AS ok FROM raw_events),
per_run AS (SELECT load_date, max(event_timestamp) FILTER (ok) AS latest FROM e GROUP BY load_date),
marks AS (
    SELECT load_date, max(latest) OVER (ORDER BY load_date) AS high_water_mark,
           max(latest) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM per_run
),
judged AS (
    SELECT e.*, high_water_mark, CASE WHEN NOT ok THEN 'invalid' WHEN event_timestamp <= before - INTERVAL 3 DAY THEN 'too_late' ELSE 'fits' END AS fate
    FROM e JOIN marks USING (load_date)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY event_id, fate ORDER BY load_date) AS delivery FROM judged)
SELECT load_date, count(*) AS rows_read, count(*) FILTER (fate = 'invalid') AS invalid, count(*) FILTER (fate = 'too_late') AS too_late,
       count(*) FILTER (fate = 'fits' AND delivery > 1) AS repeated, count(*) FILTER (fate = 'fits' AND delivery = 1) AS loaded,
       any_value(high_water_mark) AS high_water_mark
FROM numbered GROUP BY load_date
