-- A stored body as JSON, or null if it is not valid.
CASE WHEN json_valid($1) THEN $1::JSON END
