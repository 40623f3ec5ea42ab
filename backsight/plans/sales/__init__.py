"""History, snapshots and reports rebuilt from the CRM field change log."""
