"""Where data comes from and goes to: bronze tables, landing files, path readers, the table store."""
