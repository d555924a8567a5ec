"""Models trained on the activity logs, for problems that fixed rules handle poorly."""
