WITH e AS (SELECT DISTINCT * FROM order_events),
c AS (SELECT DISTINCT * FROM rule_updates),
matched AS (
  SELECT e.event_id, e.event_ts, e.order_key, e.payload, arg_max(coalesce(c.rule_value, ''), c.rule_seq) AS rule_value
  FROM e JOIN c ON c.rule_key = e.order_key AND c.changed_at <= e.event_ts GROUP BY ALL),
figures AS (
  SELECT *, TRY_CAST(regexp_extract(payload, '^qty=([0-9]{1,9});price=[0-9]{1,9}\.[0-9]{2}(;|$)', 1) AS DECIMAL(9, 0))
            * TRY_CAST(regexp_extract(payload, '^qty=[0-9]{1,9};price=([0-9]{1,9}\.[0-9]{2})(;|$)', 1) AS DECIMAL(11, 2)) AS amount,
         TRY_CAST(regexp_extract(rule_value, '^limit:([0-9]{1,9})(;|$)', 1) AS BIGINT) AS amount_limit
  FROM matched),
h AS (
  SELECT *, (row_number() OVER (PARTITION BY order_key ORDER BY event_ts, event_id) - 1) // 3 AS alert_no
  FROM figures WHERE amount >= amount_limit)
SELECT order_key, alert_no::BIGINT AS alert_no, list(event_id ORDER BY event_ts, event_id) AS event_ids,
       list(amount::DECIMAL(20, 2) ORDER BY event_ts, event_id) AS amounts, list(amount_limit ORDER BY event_ts, event_id) AS limits,
       max(event_ts) AS fired_at
FROM h GROUP BY order_key, alert_no HAVING count(*) = 3
