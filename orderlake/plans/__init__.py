"""The retail jobs: order state, clean lines, reports, audits, layers and refreshes."""
