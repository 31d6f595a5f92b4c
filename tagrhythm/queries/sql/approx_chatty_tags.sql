SELECT month, tag_id, count(*) AS est_rows, (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_rows
FROM (SELECT tag_id, strftime(timezone('Asia/Shanghai', to_timestamp(epoch_s)), '%Y-%m') AS month FROM readings)
GROUP BY month, tag_id
QUALIFY est_rows * 50 >= month_rows
