SELECT * EXCLUDE (action) FROM {{written_customer_rows}} WHERE action = 'insert'
