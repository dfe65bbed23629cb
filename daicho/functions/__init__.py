"""Column expressions for the feed's names, dates, CSV dialect, codes and error documents."""
