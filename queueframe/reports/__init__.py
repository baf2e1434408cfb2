"""Reports on backlogs, delivery guarantees and traffic."""
