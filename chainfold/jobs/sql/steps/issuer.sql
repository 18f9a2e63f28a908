SELECT DISTINCT 'contract:' || address AS account FROM rules WHERE app = 'bridge'
