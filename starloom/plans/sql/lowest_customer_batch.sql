SELECT least((SELECT min(batch_id) FROM ecom_customer),
             (SELECT min(batch_id) FROM customer_address))
