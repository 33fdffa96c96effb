"""Jobs that feed the bank's CRM."""
