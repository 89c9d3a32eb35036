"""Readers and writers of the stored tables: daily tick files, the combined
history, the calendar, the audit CSV files and the fetched hour blobs."""
