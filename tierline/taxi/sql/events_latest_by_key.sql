-- Latest event per (user_id, event_type) by ts; ties to the greatest event_id, then value, props.
SELECT event_id, ts, user_id, event_type, value, props
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events
)
WHERE rn = 1
