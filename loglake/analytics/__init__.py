"""Error and user analytics on the cleaned logs. All dates and hours are in UTC."""
