"""Score-based campaign targeting, control group assignment and outcome measurement."""
