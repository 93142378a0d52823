"""Sources and sinks: project tables, archives, command topics, targets."""
