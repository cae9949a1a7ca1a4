"""Log search and export, and log-based analysis of requests, transactions and deliveries."""
