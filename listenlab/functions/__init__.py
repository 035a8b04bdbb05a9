"""Column expressions: time parsing, text rules, geocoder JSON and repeatable draws."""
