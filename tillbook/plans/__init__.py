"""End-to-end jobs run by a scheduler: loads, crawls, corrections, maintenance and the SQL runner."""
