"""Column expressions: UTC time, hash keys, numbers, HTML anchors and XML documents."""
