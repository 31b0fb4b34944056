-- Every branch.
SELECT row_id AS l_row_id, country, city, state, postal_code, region FROM locations
