"""Where lines come from and where reports go: stored tables, text files,
uploads in mixed encodings and CSV report files."""
