-- uses: labelled_facts
-- returns: revenue DOUBLE
SELECT fact_key, orderid, source, date, year, status, client, employee, country, revenue FROM labelled_facts
