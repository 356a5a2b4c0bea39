"""Reading stored tables and statement files, and writing the stored tables back."""
