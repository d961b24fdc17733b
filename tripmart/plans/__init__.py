"""The bronze, silver and gold tables, and the jobs that build and maintain them."""
