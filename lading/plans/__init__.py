"""End-to-end import plans and the reports built on them."""
