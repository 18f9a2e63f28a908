"""Jobs that reconcile a store with changed rules or backfill history that produced no logs."""
