-- As of 2023-06-16 02:00 UTC, yesterday in Sao Paulo is 2023-06-14.
SELECT DATE '2023-06-14' AS data, name, count(DISTINCT data) AS ocorrencias
FROM occurrence_log WHERE CAST(data AS DATE) = DATE '2023-06-14' GROUP BY name
