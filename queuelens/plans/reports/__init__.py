"""Daily park reports and the queue that schedules them."""
