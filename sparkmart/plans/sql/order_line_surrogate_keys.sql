SELECT md5(
           CASE WHEN order_id IS NULL THEN '\N' ELSE length(order_id::VARCHAR) || ':' || order_id::VARCHAR END
           || '|' ||
           CASE WHEN line_number IS NULL THEN '\N' ELSE length(line_number::VARCHAR) || ':' || line_number::VARCHAR END
       ) AS line_key, order_id, line_number
FROM (SELECT DISTINCT order_id, line_number FROM raw_order_lines)
