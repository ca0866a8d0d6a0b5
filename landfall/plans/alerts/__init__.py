"""Load, backfill and reporting jobs for the wide network alerts table."""
