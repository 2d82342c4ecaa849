SELECT category, brand, channel,
       sum(if(is_return, 0, quantity * list_cents))::BIGINT AS list_value_cents,
       sum(if(is_return, 0, amount_cents))::BIGINT AS paid_cents,
       sum(if(is_return, -amount_cents, 0))::BIGINT AS refund_cents,
       sum(amount_cents)::BIGINT AS net_cents,
       CASE WHEN list_value_cents > 0 THEN (list_value_cents - paid_cents) / list_value_cents END
           AS discount_rate,
       CASE WHEN paid_cents > 0 THEN refund_cents / paid_cents END AS return_rate
FROM {{categorized_sales}}
WHERE quantity IS NOT NULL AND list_cents IS NOT NULL AND amount_cents IS NOT NULL
GROUP BY category, brand, channel
