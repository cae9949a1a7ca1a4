"""Player progression: exams, experience, recipes and profiles."""
