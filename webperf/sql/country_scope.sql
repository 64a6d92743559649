-- Non-empty, trimmed items of each country list with their 1-based position.
WITH items AS (
    SELECT list_id, pos,
           trim(item, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS code
    FROM country_lists, unnest(string_split(countries, ',')) WITH ORDINALITY AS t(item, pos)
)
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY pos) AS INTEGER) AS position, code
FROM items WHERE code <> ''
