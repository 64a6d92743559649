SELECT entry_id, url, brand, page, strategy.desktop AS desktop, strategy.mobile AS mobile FROM site_registry
