WITH e AS ({{crm_extracts}}),
runs AS (
    SELECT extract_id, extracted_at, row_number() OVER (ORDER BY extract_id) AS ri,
           lead(extracted_at) OVER (ORDER BY extract_id) AS next_time
    FROM (SELECT DISTINCT extract_id, extracted_at FROM e)
),
r AS (SELECT e.*, runs.ri, runs.next_time FROM e JOIN runs ON e.extract_id = runs.extract_id AND e.extracted_at = runs.extracted_at),
s AS (
    SELECT *, lag(ri) OVER w AS prev_ri, lead(ri) OVER w AS next_ri, lag(next_time) OVER w AS prev_missing
    FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY ri)
),
g AS (SELECT *, coalesce(prev_ri IS NOT NULL AND ri > prev_ri + 1, false) AS reopen FROM s),
seg AS (
    SELECT *, sum(CASE WHEN prev_ri IS NULL OR reopen THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY ri ROWS UNBOUNDED PRECEDING) AS segment
    FROM g
),
m AS (
    SELECT *, max(updated_at) OVER (PARTITION BY customer_id, segment ORDER BY ri
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM seg
),
v AS (
    SELECT *, CASE WHEN reopen THEN greatest(updated_at, prev_missing) ELSE updated_at END AS valid_from
    FROM m WHERE prev_ri IS NULL OR reopen OR updated_at > prior_max
),
ends AS (
    SELECT customer_id, segment, arg_max({'n': next_ri, 'r': ri, 't': next_time}, ri) AS l
    FROM seg GROUP BY customer_id, segment
),
closes AS (
    SELECT customer_id, segment,
           CASE WHEN (l.n IS NULL OR l.n > l.r + 1) AND l.t IS NOT NULL THEN l.t END AS closed_at
    FROM ends
)
SELECT md5('' || length(v.customer_id::VARCHAR) || ':' || v.customer_id::VARCHAR || '|'
           || length(strftime(v.valid_from, '%Y-%m-%d %H:%M:%S')) || ':' || strftime(v.valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       v.customer_id, v.customer_name, v.email, v.city, v.country_code, v.loyalty_tier, v.is_deleted, v.updated_at,
       v.valid_from,
       coalesce(lead(v.valid_from) OVER (PARTITION BY v.customer_id, v.segment ORDER BY v.ri), c.closed_at) AS valid_to
FROM v JOIN closes c ON v.customer_id = c.customer_id AND v.segment = c.segment
