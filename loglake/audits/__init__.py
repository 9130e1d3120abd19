"""Read-only audits of a lake's incoming data and how it was processed."""
