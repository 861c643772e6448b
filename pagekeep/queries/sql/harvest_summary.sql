SELECT $counts(outcome) FROM $converted(day_harvest)
