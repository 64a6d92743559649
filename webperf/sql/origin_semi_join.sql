-- Histogram rows of registered home origins; repeated registrations do not multiply rows.
SELECT country, year_month, origin, form_factor.name AS form, effective_connection_type.name AS connection
FROM field_histograms
WHERE origin IN (
    SELECT CASE WHEN url LIKE '%/' THEN left(url, length(url) - 1) ELSE url END
    FROM site_registry WHERE page = 'Home' AND url IS NOT NULL
)
