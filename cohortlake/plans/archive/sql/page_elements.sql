-- Every element of every page's data array.
SELECT source_s3_key, table_name, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS row_position
FROM (SELECT *, json_extract(document, '$.response.data[*]') AS elements FROM object_documents)
WHERE page_number IS NOT NULL
