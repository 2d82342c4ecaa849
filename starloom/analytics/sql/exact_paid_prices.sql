-- All prices behind the estimated quantiles, in ascending order.
SELECT category, channel, list_sort(list(amount_cents / quantity)) AS prices
FROM {{categorized_sales}} WHERE NOT is_return AND quantity > 0 AND amount_cents > 0
GROUP BY ALL
