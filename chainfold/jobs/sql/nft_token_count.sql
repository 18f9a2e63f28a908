FROM collection_totals
