SELECT $counts(outcome) FROM $converted(manifests)
