SELECT export_id, file_name FROM purchase_exports
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
