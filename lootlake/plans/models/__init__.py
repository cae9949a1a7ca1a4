"""Models that predict exam results and player churn."""
