"""The relational catalog: ten tables and six value domains derived from the documents."""
