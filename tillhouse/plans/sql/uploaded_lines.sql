-- The data lines of the expected uploads, with their values and the reason, if any, to set them aside.
WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM expected_uploads
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS texts,
           [nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '') FOR text IN texts] AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
)
SELECT *, CASE
    WHEN array_to_string(texts, ',') <> line THEN 'bad_quoting'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN NOT list_bool_and(list_transform(names, lambda name, i: CASE
        WHEN suffix(name, '_id') THEN regexp_full_match(fields[i], '-?[0-9]{1,18}')
        WHEN name = 'quantity' THEN regexp_full_match(fields[i], '-?[0-9]{1,9}')
        WHEN name = 'discount' THEN regexp_full_match(fields[i], '-?[0-9]{1,2}(\.[0-9]{1,2})?')
        WHEN name IN ('unit_price', 'amount', 'refund_amount')
            THEN regexp_full_match(fields[i], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
    END)) THEN 'bad_number'
END AS reason
FROM cut
