SELECT table_name, column_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN text = strftime(parsed, '%Y-%m-%d') THEN 'iso_date'
            WHEN text = strftime(parsed, '%Y-%m-%d %H:%M:%S') THEN 'iso_datetime'
            WHEN text = strftime(parsed, '%d/%m/%Y') THEN 'day_first'
            ELSE 'unparseable' END AS date_format,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
       min(parsed) AS earliest, max(parsed) AS latest
FROM date_texts
GROUP BY table_name, column_name, date_format
