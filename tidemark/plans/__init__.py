"""End-to-end jobs, each a lazy DataFrame plan over the detail tables."""
