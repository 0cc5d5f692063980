SELECT relation, column_name, row_key FROM required_values WHERE is_null
