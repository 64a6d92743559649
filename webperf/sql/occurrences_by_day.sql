SELECT CAST(data AS DATE) AS data, name, count(DISTINCT data) AS ocorrencias, count(*) AS rows
FROM occurrence_log GROUP BY 1, 2
