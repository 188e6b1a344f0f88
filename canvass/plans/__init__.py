"""Jobs: each reads the survey tables under a folder and returns (or writes) one result."""
