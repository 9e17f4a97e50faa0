"""Job monitoring: logs, metrics and error messages."""
