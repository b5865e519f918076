"""Models trained on the activity history and the logs."""
