"""Temperature time series per hotel, and the weather during guests' stays."""
