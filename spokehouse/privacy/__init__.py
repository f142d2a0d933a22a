"""PII protection, role-based exports and de-identified analytics for customer data."""
