"""Reports for the retention team: buying behaviour, score history, explanations and campaigns."""
