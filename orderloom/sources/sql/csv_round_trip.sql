SELECT nullif(COLUMNS(*), '') AS "\0" FROM access_customers
