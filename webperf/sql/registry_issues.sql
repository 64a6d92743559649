-- First issue of each registry entry the loads would skip or duplicate.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS same_url FROM site_registry
),
issues AS (
    SELECT entry_id, url,
        CASE
            WHEN url IS NULL THEN 'null_url'
            WHEN regexp_matches(url, '^\s|\s$') THEN 'url_spaces'
            WHEN page IS NULL THEN 'null_page'
            WHEN lower(page) IN ('home', 'product', 'category', 'search', 'checkout', 'blog')
                 AND page NOT IN ('Home', 'Product', 'Category', 'Search', 'Checkout', 'Blog') THEN 'page_case'
            WHEN strategy IS NULL THEN 'null_strategy'
            WHEN NOT coalesce(strategy.desktop, false) AND NOT coalesce(strategy.mobile, false) THEN 'no_device'
            WHEN same_url > 1 THEN 'repeated_url'
        END AS issue
    FROM counted
)
SELECT entry_id, url, issue FROM issues WHERE issue IS NOT NULL
