"""Analytics beyond current-state views: graph analysis, approximate metrics and a sales model."""
