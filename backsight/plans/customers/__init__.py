"""Reports that combine CRM and shop floor data."""
