"""End-to-end plans: the statistics and latest-weather answers, loads and migration."""
