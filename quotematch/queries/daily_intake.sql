SELECT *, messages / sum(messages) OVER (PARTITION BY log_day) AS day_share
FROM (
    SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_day, status, count(*) AS messages,
           count(DISTINCT nullif(email_from, '')) AS senders
    FROM message_log GROUP BY ALL
)
