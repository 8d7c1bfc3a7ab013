"""Load plans: the jobs that write and maintain the warehouse's tables."""
