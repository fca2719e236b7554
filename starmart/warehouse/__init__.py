"""Star schema definition, loading and load verification for six dimensions and two fact tables."""
