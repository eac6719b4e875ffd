-- The place, name and type of each field of an export line.
SELECT row_number() OVER () AS place, column_name, column_type FROM (DESCRIBE tracking)
